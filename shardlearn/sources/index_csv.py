"""The photo index as CSV lines of ``id,url,landmark_id``.

Spark's CSV reader forgives an unclosed quote, trims numbers and cannot say why it rejected a line, so one
pattern does the strict split here. Ids stay text: some of them read like numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.operators.skew import number_rows

HEADER = "id,url,landmark_id"
INDEX_COLUMNS = ("line_no", "id", "url", "landmark_id")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'({_QUOTED_PATTERN}|(?:[^",]++|"[^",]*+")*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line`` from a text file, or from a folder's files in filename order."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered = number_rows(lines, ["file", "block", "serial"])
    return numbered.select((F.col("position") + 1).alias("line_no"), "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields plus the raw text and a ``status``, skipping headers and empty lines.

    The status is ``malformed`` for an unclosed quote or a wrong field count, ``bad_class`` for a class id that
    is not a 64-bit integer, and ``ok`` otherwise. Fields are populated only for ``ok`` lines, and empty fields
    become null. Paired quotes inside an unquoted field are treated as literal text.
    """
    records = lines.withColumn("record", F.regexp_replace("line", r"\r\z", ""))
    records = records.filter(~F.col("record").isin("", HEADER)).withColumn(
        "class_text", _extract_field(3)
    )
    landmark_id = F.when(
        F.col("class_text").rlike(_INTEGER_PATTERN),
        F.col("class_text").try_cast("bigint"),
    )
    status = (
        F.when(~F.col("record").rlike(_RECORD_PATTERN), "malformed")
        .when(F.col("class_text").isNotNull() & landmark_id.isNull(), "bad_class")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return records.withColumn("status", status).select(
        "line_no",
        F.when(is_valid, _extract_field(1)).alias("id"),
        F.when(is_valid, _extract_field(2)).alias("url"),
        landmark_id.alias("landmark_id"),
        "status",
        "line",
    )


def _extract_field(group_index: int) -> Column:
    field = F.regexp_extract("record", _RECORD_PATTERN, group_index)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(field),
        F.lit(""),
    )
