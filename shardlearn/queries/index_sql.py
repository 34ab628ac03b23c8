"""DuckDB reference SQL for the index queries, run against views named after the source tables."""


def seeded_hash_sql(salt: str, key: str) -> str:
    """Return a SQL expression for the library's seeded hash of a column, using the default seed."""
    return f"('0x' || md5('1234:{salt}:' || {key})[:15])::BIGINT"


CLASS_COUNTS = """
SELECT landmark_id, count(*) AS n_lines, count(DISTINCT id) AS n_images, n_images >= 50 AS eligible
FROM image_index WHERE landmark_id IS NOT NULL GROUP BY landmark_id
"""

QUOTA = f"(30 + {seeded_hash_sql('quota', 'landmark_id')} % 21)::INT"
TEST_QUOTA = f"(3 + {seeded_hash_sql('test_quota', 'landmark_id')} % 3)::INT"

RANKED_PHOTOS = f"""
SELECT *, row_number() OVER (PARTITION BY landmark_id ORDER BY {seeded_hash_sql("row", "id")}, id)::INT AS draw_rank
FROM (
    FROM image_index WHERE id IS NOT NULL AND landmark_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY landmark_id, id ORDER BY line_no) = 1
)
"""

ELIGIBLE_CLASSES = f"SELECT landmark_id, n_images, {QUOTA} AS quota FROM ({CLASS_COUNTS}) WHERE eligible"

READ_INDEX_CSV = r"""
WITH records AS (
    SELECT line_no, regexp_replace(line, '\r$', '') AS record FROM index_lines
    WHERE record NOT IN ('', 'id,url,landmark_id')
), matched AS (
    SELECT line_no, '("(?:[^"]|"")*"|[^",]*)' AS field, '^' || concat_ws(',', field, field, field) || '$' AS pattern,
           regexp_matches(record, pattern) AS well_formed, regexp_extract(record, pattern, ['a', 'b', 'c']) AS raw
    FROM records
), checked AS (
    SELECT line_no,
           [if(text[1] = '"', text[2:-2], text) FOR text IN [raw.a, raw.b, raw.c]] AS unquoted,
           [nullif(replace(text, '""', '"'), '') FOR text IN unquoted] AS fields,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN fields[3] IS NULL THEN 'ok'
                WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') AND TRY_CAST(fields[3] AS BIGINT) IS NOT NULL THEN 'ok'
                ELSE 'bad_class' END AS status
    FROM matched
)
SELECT line_no, if(status = 'ok', fields[1], NULL) AS id, if(status = 'ok', fields[2], NULL) AS url,
       if(status = 'ok', fields[3], NULL)::BIGINT AS landmark_id, status
FROM checked
"""

CLASS_ROWS = """
SELECT line_no, landmark_id, row_number() OVER (ORDER BY line_no) - 1 AS position, id, url,
       'train/' || landmark_id || '/' || id || '.jpg' AS path
FROM image_index
WHERE landmark_id = (
    SELECT landmark_id FROM image_index WHERE landmark_id IS NOT NULL
    GROUP BY landmark_id ORDER BY count(*) DESC, landmark_id LIMIT 1
)
"""

SAMPLE_CLASSES = f"""
SELECT landmark_id, n_images,
       row_number() OVER (ORDER BY {seeded_hash_sql("class", "landmark_id")}, landmark_id)::INT AS draw_rank,
       quota, {TEST_QUOTA} AS test_quota
FROM ({ELIGIBLE_CLASSES}) ORDER BY draw_rank LIMIT 1066
"""

SAMPLE_PER_CLASS = f"""
SELECT landmark_id, id, line_no, url, quota, draw_rank
FROM ({RANKED_PHOTOS}) JOIN ({ELIGIBLE_CLASSES}) USING (landmark_id) WHERE draw_rank <= quota
"""

BACKUP_POOL = f"""
SELECT landmark_id, id, line_no, url, row_number() OVER (PARTITION BY landmark_id ORDER BY line_no) AS backup_order
FROM ({RANKED_PHOTOS}) JOIN ({ELIGIBLE_CLASSES}) USING (landmark_id) WHERE draw_rank > quota
"""
