"""DuckDB reference SQL for the sharding queries."""

from shardlearn.queries.index_sql import seeded_hash_sql

TRAINING_EXAMPLES = """
SELECT row_id, (list_position(onehot, 1) - 1)::INT AS label, label % 8 AS shard, flatten(flatten(pixels)) AS features
FROM x_train JOIN y_train USING (row_id) WHERE list_contains(onehot, 1)
"""

_STORED_POSITION = "row_number() OVER (ORDER BY row_id) - 1"
_SHUFFLED_POSITION = "row_number() OVER (ORDER BY md5('1234:shuffle:' || row_id)) - 1"

_PLACED_EXAMPLES = f"""
SELECT row_id, shard, row_number() OVER (PARTITION BY shard ORDER BY row_id) - 1 AS position,
       count(*) OVER (PARTITION BY shard) AS shard_n
FROM ({TRAINING_EXAMPLES})
"""

SHUFFLE_EXAMPLES = (
    f"SELECT row_id, label, {_SHUFFLED_POSITION} AS position FROM ({TRAINING_EXAMPLES})"
)

SHARD_BY_LABEL = f"SELECT row_id, label, shard FROM ({TRAINING_EXAMPLES})"

SHARD_CONTIGUOUS = f"""
SELECT row_id, label, position, (position * 8 // count(*) OVER ())::INT AS shard
FROM (SELECT row_id, label, {_STORED_POSITION} AS position FROM ({TRAINING_EXAMPLES}))
"""

REBALANCE_SHARDS = f"""
SELECT row_id, shard AS old_shard, ({seeded_hash_sql("rebalance", "row_id")} % 4)::INT AS shard FROM ({TRAINING_EXAMPLES})
"""

SHARD_BY_CUSTOM_KEY = f"""
SELECT row_id, (len([v FOR v IN features IF v >= 0.5]) - 24)::INT AS shard_key, (shard_key % 8 + 8) % 8 AS shard
FROM ({TRAINING_EXAMPLES})
"""

SHARD_PROFILE = f"""
SELECT shard, label, count(*) AS n, shard_n, n / shard_n AS share, shard_n > 128 AS trainable
FROM (SELECT *, count(*) OVER (PARTITION BY shard) AS shard_n FROM ({TRAINING_EXAMPLES}))
GROUP BY shard, label, shard_n
"""

VALIDATION_SPLIT = f"""
SELECT row_id, shard, position, if(position < shard_n * 9 // 10, 'train', 'validation') AS role
FROM ({_PLACED_EXAMPLES})
"""

ASSIGN_BATCHES = f"""
SELECT shard, position // 32 AS batch, count(*)::INT AS n, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM ({_PLACED_EXAMPLES}) WHERE shard_n > 32 GROUP BY shard, batch
"""

COMPARE_SHARD_SKEW = f"""
WITH ranked AS (
    SELECT label, count(*) OVER () AS total, {_STORED_POSITION} AS stored_at, {_SHUFFLED_POSITION} AS shuffled_at
    FROM ({TRAINING_EXAMPLES})
), placed AS (
    SELECT label, n_shards, unnest(['label', 'contiguous', 'shuffled']) AS layout,
           unnest([label % n_shards, stored_at * n_shards // total, shuffled_at * n_shards // total])::INT AS shard
    FROM (SELECT *, unnest([2, 4, 8, 16]) AS n_shards FROM ranked)
), overall AS (
    SELECT list({{'label': label, 'share': share}})
    FROM (SELECT label, count(*) / max(total) AS share FROM ranked GROUP BY 1)
), shards AS (
    SELECT layout, n_shards, shard, count(*) AS n, count(DISTINCT label)::INT AS n_labels, histogram(label) AS counts,
           (FROM overall) AS mix
    FROM placed GROUP BY layout, n_shards, shard
)
SELECT layout, n_shards, shard, n, n_labels,
       list_sum([abs(coalesce(counts[part.label], 0) / n - part.share) FOR part IN mix]) / 2 AS label_distance
FROM shards
"""
