"""DuckDB reference SQL for the image store queries.

SQL cannot decode images, so a file is treated as valid if it has a JPEG or PNG header and the matching trailer.
This is equivalent to validating by decoding as long as truncation is the only form of corruption.
"""

from shardlearn.queries.index_sql import RANKED_PHOTOS


def is_valid_image_sql(content: str) -> str:
    """Return a SQL predicate that checks whether a binary column holds a complete image file."""
    return f"coalesce(hex({content}) LIKE 'FFD8%FFD9' OR hex({content}) LIKE '89504E47%49454E44AE426082', false)"


IMAGE_FILES = r"""
SELECT path, content, split_part(path, '/', 1) AS split, split_part(path, '/', 2)::BIGINT AS landmark_id,
       split_part(path, '/', 3)[:-5] AS id
FROM image_store WHERE regexp_full_match(path, '(train|test)/(0|[1-9][0-9]{0,17})/[^/]+\.jpg')
"""

TRAINING_FILES = f"FROM ({IMAGE_FILES}) WHERE split = 'train'"

LIST_STORE_CLASSES = f"""
SELECT landmark_id, count(*) FILTER (split = 'train') AS n_train_files, count(*) FILTER (split = 'test') AS n_test_files
FROM ({IMAGE_FILES}) GROUP BY landmark_id HAVING n_train_files > 0
"""

PENDING_DOWNLOADS = f"""
SELECT landmark_id, id, url, path, if(modified_at IS NULL, 'missing', 'damaged') AS reason
FROM (SELECT *, 'train/' || landmark_id || '/' || id || '.jpg' AS path FROM ({RANKED_PHOTOS}))
LEFT JOIN image_store USING (path)
WHERE NOT {is_valid_image_sql("content")}
"""

EXCLUDE_TRAIN = f"""
WITH trained AS MATERIALIZED ({TRAINING_FILES})
SELECT landmark_id, id, line_no, url
FROM ({RANKED_PHOTOS}) ANTI JOIN trained USING (landmark_id, id)
WHERE landmark_id IN (SELECT landmark_id FROM trained)
"""

AUDIT_STORE = f"""
WITH images AS MATERIALIZED ({IMAGE_FILES}), trained AS (FROM images WHERE split = 'train')
SELECT path, split, landmark_id, id,
       CASE WHEN split IS NULL THEN 'stray'
            WHEN split = 'test' AND EXISTS (FROM trained t WHERE t.landmark_id = f.landmark_id AND t.id = f.id)
                THEN 'in_train'
            WHEN split = 'test' AND landmark_id NOT IN (SELECT landmark_id FROM trained) THEN 'unknown_class'
            WHEN NOT EXISTS (FROM image_index i WHERE i.landmark_id = f.landmark_id AND i.id = f.id) THEN 'not_indexed'
            ELSE 'ok' END AS finding
FROM image_store LEFT JOIN images f USING (path)
"""

VALIDATE_IMAGES = f"""
SELECT path,
       CASE WHEN content IS NULL THEN 'unreadable'
            WHEN octet_length(content) = 0 THEN 'empty'
            WHEN NOT regexp_matches(hex(content), '^(FFD8|89504E47)') THEN 'not_image'
            WHEN NOT {is_valid_image_sql("content")} THEN 'damaged'
            ELSE 'ok' END AS verdict,
       octet_length(content) AS n_bytes
FROM image_store
"""
