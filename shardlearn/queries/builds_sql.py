"""DuckDB SQL equivalents of the download and build queries, evaluated over all responses at once."""

from shardlearn.queries.index_sql import (
    ELIGIBLE_CLASSES,
    RANKED_PHOTOS,
    SAMPLE_CLASSES,
    TEST_QUOTA,
)
from shardlearn.queries.stores_sql import TRAINING_FILES, is_valid_image_sql


def image_dimension_sql(content: str, side: str) -> str:
    """Return SQL that extracts the ``width`` or ``height`` from a PNG or baseline JPEG header."""
    png_hex_slice, jpeg_group = {"width": ("33:40", 2), "height": ("41:48", 1)}[side]
    jpeg_expr = f"regexp_extract(hex({content}), '^(?:..)*?FFC0....08(....)(....)', {jpeg_group})"
    return f"TRY_CAST('0x' || if(hex({content}) LIKE 'FFD8%', {jpeg_expr}, hex({content})[{png_hex_slice}]) AS INT)"


_OUTCOME = f"""
CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_error'
     WHEN NOT {is_valid_image_sql("body")} THEN 'bad_image' ELSE 'ok' END
"""

_FETCHED_PHOTOS = f"""
SELECT *, {_OUTCOME} = 'ok' AS works, landmark_id || '/' || id || '.jpg' AS file
FROM ({RANKED_PHOTOS}) LEFT JOIN url_responses USING (url)
"""

_ROLE = "if(draw_rank <= quota, 'selected', 'backup')"
_QUEUE_PLACE = (
    "row_number() OVER (PARTITION BY landmark_id ORDER BY draw_rank > quota, line_no)"
)

FETCH_URLS = f"""
SELECT line_no, if(coalesce(i.url, '') = '', 'no_url', {_OUTCOME}) AS outcome, status,
       if(outcome = 'ok', octet_length(body), NULL) AS n_bytes, if(outcome = 'ok', sha256(body), NULL) AS sha256
FROM image_index i LEFT JOIN url_responses r ON nullif(i.url, '') = r.url
"""

FETCH_FAILURES_BY_HOST = f"""
SELECT lower(regexp_extract(url, '://([^/]*)', 1)) AS host, count(*) AS n_urls,
       count(*) FILTER (outcome = 'no_answer') AS n_no_answer, count(*) FILTER (outcome = 'http_error') AS n_http_error,
       count(*) FILTER (outcome = 'bad_image') AS n_bad_image, count(*) FILTER (outcome = 'ok') AS n_ok
FROM (
    SELECT url, {_OUTCOME} AS outcome
    FROM (SELECT DISTINCT url FROM image_index WHERE url IS NOT NULL) LEFT JOIN url_responses USING (url)
)
GROUP BY 1
"""

BACKFILL_WAVES = f"""
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT landmark_id, id, quota, works, place,
           count(*) FILTER (NOT works) OVER (PARTITION BY landmark_id ORDER BY place) AS failures
    FROM (SELECT *, {_QUEUE_PLACE} AS place FROM ({_FETCHED_PHOTOS}) JOIN ({ELIGIBLE_CLASSES}) USING (landmark_id))
), waves AS (
    SELECT landmark_id, 0 AS wave, 0::BIGINT AS after_place, quota::BIGINT AS last_place FROM ({ELIGIBLE_CLASSES})
    UNION ALL
    SELECT landmark_id, wave + 1, last_place, quota + failures
    FROM waves JOIN queue USING (landmark_id) WHERE place = last_place AND quota + failures > last_place
)
SELECT landmark_id, id, wave, works AS ok
FROM queue JOIN waves USING (landmark_id) WHERE place > after_place AND place <= last_place
"""

CURATION_REPORT = f"""
SELECT landmark_id, n_images, quota, least(quota, count(*) FILTER (works))::INT AS n_train,
       (n_train - count(*) FILTER (works AND p.draw_rank <= quota))::INT AS n_backfilled,
       test_quota, least(test_quota, count(*) FILTER (works) - n_train)::INT AS n_test
FROM ({_FETCHED_PHOTOS}) p JOIN ({SAMPLE_CLASSES}) USING (landmark_id)
GROUP BY landmark_id, n_images, quota, test_quota
"""

BUILD_TRAIN_SET = f"""
SELECT landmark_id, id, url, quota, {_ROLE} AS role, 'train/' || file AS path,
       {image_dimension_sql("body", "width")} AS source_width, {image_dimension_sql("body", "height")} AS source_height
FROM ({_FETCHED_PHOTOS}) JOIN (SELECT landmark_id, quota FROM ({SAMPLE_CLASSES})) USING (landmark_id)
WHERE works QUALIFY {_QUEUE_PLACE} <= quota
"""

BUILD_TEST_SET = f"""
WITH trained AS MATERIALIZED ({TRAINING_FILES})
SELECT landmark_id, id, url, quota, {_ROLE} AS role, 'test/' || file AS path
FROM ({_FETCHED_PHOTOS})
JOIN (SELECT DISTINCT landmark_id, {TEST_QUOTA} AS quota FROM trained) USING (landmark_id)
ANTI JOIN trained USING (landmark_id, id)
WHERE works QUALIFY {_QUEUE_PLACE} <= quota
"""

RESUME_TRAIN_SET = f"""
SELECT landmark_id, id, {_ROLE} AS role, if({is_valid_image_sql("content")}, 'stored', 'fetched') AS origin,
       'train/' || file AS path
FROM ({_FETCHED_PHOTOS}) JOIN (SELECT landmark_id, quota FROM ({SAMPLE_CLASSES})) USING (landmark_id)
LEFT JOIN image_store s ON s.path = 'train/' || file
WHERE works OR origin = 'stored' QUALIFY {_QUEUE_PLACE} <= quota
"""
