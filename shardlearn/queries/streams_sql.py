"""DuckDB reference SQL for the final results of the streaming queries, computed over the full tables."""

from shardlearn.queries.builds_sql import image_dimension_sql
from shardlearn.queries.index_sql import CLASS_COUNTS
from shardlearn.queries.stores_sql import TRAINING_FILES, is_valid_image_sql
from shardlearn.queries.updates_sql import MERGE_WEIGHTED

STREAM_CLASS_COUNTS = f"SELECT landmark_id, n_images, eligible FROM ({CLASS_COUNTS})"

STREAM_FETCH_TO_STORE = f"""
SELECT landmark_id, id, 'train/' || landmark_id || '/' || id || '.jpg' AS path, count(*) AS n_lines,
       count(*) FILTER (status = 200 AND {is_valid_image_sql("body")}) > 0 AS stored
FROM image_index LEFT JOIN url_responses USING (url)
WHERE id IS NOT NULL AND landmark_id IS NOT NULL GROUP BY landmark_id, id
"""

STREAM_RESIZE_IMAGES = f"""
SELECT path, {is_valid_image_sql("content")} AS resized,
       if(resized, {image_dimension_sql("content", "width")}, NULL) AS source_width,
       if(resized, {image_dimension_sql("content", "height")}, NULL) AS source_height,
       if(resized, 224, NULL) AS width, if(resized, 224, NULL) AS height
FROM ({TRAINING_FILES})
"""

STREAM_MERGE_UPDATES = f"""
SELECT run_id, round_no, tensor, n_shards, sum(delta) AS delta_sum, sqrt(sum(delta ^ 2)) AS delta_l2
FROM ({MERGE_WEIGHTED}) GROUP BY ALL
"""
