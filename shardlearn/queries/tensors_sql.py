"""DuckDB reference SQL for the tensor queries."""

ZIP_EXAMPLES = """
SELECT split, row_id, (list_position(onehot, 1) - 1)::INT AS label, len([v FOR v IN onehot IF v = 1])::INT AS n_ones,
       len(features)::INT AS n_features, list_sum(list_transform(features, lambda v, i: v::DOUBLE * i)) AS weighted_sum
FROM (
    SELECT 'train' AS split, row_id, flatten(flatten(pixels)) AS features, onehot
    FROM x_train JOIN y_train USING (row_id)
    UNION ALL
    SELECT 'test', row_id, flatten(flatten(pixels)), onehot FROM x_test JOIN y_test USING (row_id)
)
"""

_SHAPES_OF_SPLIT = """
SELECT 'x_{split}' AS tensor, count(*) AS n_rows,
       concat_ws('x', count(*), max(len(pixels)), max(list_max([len(line) FOR line IN pixels])),
                 max(list_max([len(pixel) FOR pixel IN flatten(pixels)]))) AS shape,
       min(len(flatten(flatten(pixels))))::INT AS min_values, max(len(flatten(flatten(pixels))))::INT AS max_values,
       count(*) FILTER (onehot IS NULL) AS n_unpaired
FROM x_{split} LEFT JOIN y_{split} USING (row_id)
UNION ALL
SELECT 'y_{split}', count(*), concat_ws('x', count(*), max(len(onehot))), min(len(onehot))::INT, max(len(onehot))::INT,
       count(*) FILTER (pixels IS NULL)
FROM y_{split} LEFT JOIN x_{split} USING (row_id)
"""

DATASET_SHAPE = f"{_SHAPES_OF_SPLIT.format(split='train')} UNION ALL {_SHAPES_OF_SPLIT.format(split='test')}"
