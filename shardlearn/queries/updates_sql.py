"""DuckDB SQL equivalents of the queries on run settings and logged updates."""

_SOUND_WEIGHTAGES = """
coalesce(len(weightages) = 2 AND weightages[1] >= 0 AND weightages[2] >= 0 AND weightages[1] + weightages[2] > 0, false)
"""

_PARSED_RUNS = """
SELECT *, if(json_valid(saved_config), saved_config, NULL)::JSON AS document,
       coalesce(json_type(document, '$.config') = 'OBJECT', false) AS readable,
       coalesce(document ->> '$.config.mode', 'asynchronous') AS mode,
       coalesce(document ->> '$.config.frequency', 'epoch') AS frequency
FROM run_settings
"""

_CURRENT_UPDATES = """
FROM (FROM shard_updates QUALIFY row_number() OVER (PARTITION BY run_id, round_no, shard ORDER BY update_id DESC) = 1)
WHERE acc IS NOT NULL
"""

_WEIGHTED_UPDATES = f"""
SELECT run_id, round_no, shard, update_id, deltas,
       if({_SOUND_WEIGHTAGES},
          (weightages[1] * acc_share + weightages[2] * n_share) / list_sum(weightages), 1 / k) AS weight
FROM (
    SELECT *, count(*) OVER one_round AS k,
           coalesce(acc / nullif(sum(acc) OVER one_round, 0), 1 / k) AS acc_share,
           coalesce(n / nullif(sum(n) OVER one_round, 0), 1 / k) AS n_share
    FROM ({_CURRENT_UPDATES}) WINDOW one_round AS (PARTITION BY run_id, round_no)
) LEFT JOIN run_settings USING (run_id)
"""


def _unnest_values_sql(updates_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (tensor_values), generate_subscripts(tensor_values, 1)::INT - 1 AS position,
           unnest(tensor_values)::DOUBLE AS value
    FROM (
        SELECT * EXCLUDE (deltas), generate_subscripts(deltas, 1)::INT - 1 AS tensor, unnest(deltas) AS tensor_values
        FROM ({updates_sql})
    )
    """


_MODEL_VALUES = """
SELECT model, tensor, name, generate_subscripts(weights, 1)::INT - 1 AS position, unnest(weights)::DOUBLE AS stored
FROM model_weights
"""

READ_SAVED_CONFIGS = f"""
SELECT run_id, 'ok' AS status, document ->> '$.class_name' AS class_name, mode, frequency,
       coalesce((document ->> '$.config.batch_size')::INT, 32) AS batch_size,
       (document ->> '$.config.num_workers')::INT AS num_workers,
       coalesce(array_to_string(list_sort([
           name FOR name IN json_keys(document, '$.config')
           IF name NOT IN ('mode', 'frequency', 'batch_size', 'num_workers', 'parameter_server_mode')
       ]), ','), '') AS extra_keys
FROM ({_PARSED_RUNS}) WHERE readable
UNION ALL BY NAME
SELECT run_id, if(saved_config IS NULL, 'missing', 'unreadable') AS status FROM ({_PARSED_RUNS}) WHERE NOT readable
"""

VALIDATE_RUN_SETTINGS = f"""
SELECT run_id, coalesce(r.epochs, 10) AS epochs, coalesce(r.batch_size, 32) AS batch_size,
       coalesce(r.validation_split, 0.1) AS validation_split,
       concat_ws(',',
           if(model IN (SELECT model FROM model_weights), NULL, 'model'),
           if(mode IN ('synchronous', 'asynchronous', 'hogwild'), NULL, 'mode'),
           if(frequency IN ('epoch', 'batch'), NULL, 'frequency'),
           if(r.epochs < 1, 'epochs', NULL),
           if(r.batch_size < 1, 'batch_size', NULL),
           if(r.validation_split < 0 OR r.validation_split >= 1, 'validation_split', NULL),
           if(weightages IS NULL OR {_SOUND_WEIGHTAGES}, NULL, 'weightages')
       ) AS problems,
       CASE WHEN mode IN ('asynchronous', 'hogwild') THEN 'sum'
            WHEN mode = 'synchronous' THEN if({_SOUND_WEIGHTAGES}, 'weighted', 'mean') END AS merge_rule
FROM ({_PARSED_RUNS}) r
"""

SHARD_WEIGHTS = (
    f"SELECT run_id, round_no, shard, update_id, weight FROM ({_WEIGHTED_UPDATES})"
)

MERGE_MEAN = f"""
SELECT run_id, round_no, tensor, position, count(*)::INT AS n_shards, avg(value) AS delta
FROM ({_unnest_values_sql(_CURRENT_UPDATES)}) GROUP BY ALL
"""

MERGE_WEIGHTED = f"""
SELECT run_id, round_no, tensor, position, count(*)::INT AS n_shards, sum(weight * value) AS delta
FROM ({_unnest_values_sql(_WEIGHTED_UPDATES)}) GROUP BY ALL
"""

MERGE_SUM = f"""
SELECT run_id, tensor, position, count(*) AS n_updates, sum(value) AS delta
FROM ({_unnest_values_sql("SELECT DISTINCT update_id, run_id, deltas FROM shard_updates")}) GROUP BY ALL
"""

SCALE_UPDATES = f"""
SELECT run_id, round_no, shard, tensor, count(*)::INT AS n_values, sum(weight * value) AS scaled_sum,
       sqrt(sum((weight * value) ^ 2)) AS scaled_l2
FROM ({_unnest_values_sql(_WEIGHTED_UPDATES)}) GROUP BY ALL
"""

UPDATE_DRIFT = f"""
SELECT run_id, round_no, shard, sqrt(sum(value ^ 2)) AS delta_l2, sqrt(sum((value - mean) ^ 2)) AS distance,
       sum(value * mean) / nullif(sqrt(sum(value ^ 2)) * sqrt(sum(mean ^ 2)), 0) AS cosine
FROM (
    SELECT *, avg(value) OVER (PARTITION BY run_id, round_no, tensor, position) AS mean
    FROM ({_unnest_values_sql(_CURRENT_UPDATES)})
)
GROUP BY run_id, round_no, shard
"""

SUBTRACT_PARAMS = f"""
SELECT tensor, position, earlier.name, earlier.stored - later.stored AS delta
FROM ({_MODEL_VALUES}) earlier JOIN ({_MODEL_VALUES}) later USING (tensor, position)
WHERE earlier.model = 'start' AND later.model = 'saved'
"""

REPLAY_ROUNDS = f"""
SELECT run_id, tensor, position, count(*)::INT AS n_rounds, any_value(stored) - sum(delta) AS value
FROM ({MERGE_WEIGHTED}) JOIN run_settings USING (run_id) JOIN ({_MODEL_VALUES}) USING (model, tensor, position)
GROUP BY run_id, tensor, position
"""
