"""Parse and validate the settings in a DataFrame of training run requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.operators.skew import skew_aware_join
from shardlearn.training.settings import ASYNCHRONOUS, FREQUENCIES, MODES, SYNCHRONOUS

# Defaults for settings omitted from a saved config or a run request.
CONFIG_DEFAULTS = {
    "mode": ASYNCHRONOUS,
    "frequency": "epoch",
    "batch_size": 32,
    "num_workers": None,
}
REQUEST_DEFAULTS = {"epochs": 10, "batch_size": 32, "validation_split": 0.1}

_STANDARD_KEYS = [*CONFIG_DEFAULTS, "parameter_server_mode"]


def parse_saved_configs(runs: DataFrame) -> DataFrame:
    """Parse each run's saved JSON into columns, applying defaults and listing non-standard keys in ``extra_keys``.

    ``status`` is ``missing``, ``unreadable`` or ``ok``. Values are returned as written, without validation.
    """
    is_readable = F.col("config").isNotNull()
    extra_keys = F.array_except(F.map_keys("config"), F.lit(_STANDARD_KEYS))
    values = {
        "class_name": F.try_variant_get("document", "$.class_name", "string"),
        **{name: _config_value(name) for name in CONFIG_DEFAULTS},
        "extra_keys": F.array_join(F.sort_array(extra_keys), ","),
    }
    status = (
        F.when(F.col("saved_config").isNull(), "missing")
        .when(is_readable, "ok")
        .otherwise("unreadable")
    )
    columns = [F.when(is_readable, value).alias(name) for name, value in values.items()]
    return _parse_config_json(runs).select("run_id", status.alias("status"), *columns)


def has_valid_weightages() -> Column:
    """Return whether ``weightages`` contains exactly two non-negative numbers with a positive sum."""
    by_accuracy = F.get("weightages", 0)
    by_size = F.get("weightages", 1)
    is_valid = (
        (F.array_size("weightages") == 2)
        & (by_accuracy >= 0)
        & (by_size >= 0)
        & (by_accuracy + by_size > 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def validate_run_requests(runs: DataFrame, models: DataFrame) -> DataFrame:
    """Return each run's effective training settings, the names of invalid ones (``problems``) and ``merge_rule``."""
    known_models = (
        models.select("model").distinct().withColumn("known_model", F.lit(True))
    )
    requests = _parse_config_json(
        skew_aware_join(runs, known_models, ["model"], salt_by="run_id", how="left")
    )
    requests = requests.withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in REQUEST_DEFAULTS.items()
        }
    )
    mode = _config_value("mode")
    checks = {
        "model": F.col("known_model").isNotNull(),
        "mode": mode.isin(*MODES),
        "frequency": _config_value("frequency").isin(*FREQUENCIES),
        "epochs": F.col("epochs") >= 1,
        "batch_size": F.col("batch_size") >= 1,
        "validation_split": (F.col("validation_split") >= 0)
        & (F.col("validation_split") < 1),
        "weightages": F.col("weightages").isNull() | has_valid_weightages(),
    }
    problems = F.concat_ws(
        ",", *[F.when(~is_valid, name) for name, is_valid in checks.items()]
    )
    averaging_rule = F.when(has_valid_weightages(), "weighted").otherwise("mean")
    merge_rule = F.when(mode == SYNCHRONOUS, averaging_rule).when(checks["mode"], "sum")
    return requests.select(
        "run_id",
        *REQUEST_DEFAULTS,
        problems.alias("problems"),
        merge_rule.alias("merge_rule"),
    )


def _parse_config_json(runs: DataFrame) -> DataFrame:
    # The parser stops after the first JSON value, so wrap the input in brackets to detect trailing text.
    values = F.try_parse_json(
        F.concat(F.lit("["), "saved_config", F.lit("]"))
    ).try_cast("array<variant>")
    documents = runs.withColumn(
        "document", F.when(F.array_size(values) == 1, F.get(values, 0))
    )
    return documents.withColumn(
        "config", F.try_variant_get("document", "$.config", "map<string, variant>")
    )


def _config_value(name: str) -> Column:
    default = CONFIG_DEFAULTS[name]
    return F.coalesce(
        F.col("config")[name].try_cast("string" if isinstance(default, str) else "int"),
        F.lit(default),
    )
