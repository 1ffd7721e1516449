"""Permissive parsing of CSV exports with varying file layouts and possibly malformed lines.

The input is a table of lines: ``file_id``, a 1-based ``line_no`` and ``line_text``. Each line is
validated independently, so a large file can be split across tasks like any other data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.columns import all_of
from touchledger.functions.parsing import (
    MISSING_TOKENS,
    null_if_missing,
    parse_value,
    split_record,
    unquote,
)
from touchledger.operators.frames import broadcast_if_small
from touchledger.operators.timeline import SUM, Timeline, running
from touchledger.sources.layouts import ExportLayout
from touchledger.sources.storage import materialize

BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"
BAD_VALUE = "bad_value"


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the text files at ``location`` as numbered lines. ``file_id`` is a hash of the file path."""
    lines = materialize(
        spark.read.text(location).select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    lines_by_file = Timeline.of(lines, "file_id", ["block", "place"])
    return lines_by_file.scan(line_no=running(SUM, F.lit(1))).rows.select(
        "file_id", "line_no", "line_text"
    )


def _parse_valid_headers(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return the column count and indices for headers that contain each required column exactly once."""
    is_header = F.col("line_no") == 1
    # Spark may evaluate the name check before the line number filter, so also null out other lines.
    header_text = F.regexp_replace(
        F.when(is_header, F.col("line_text")), "\\A\ufeff", ""
    )
    headers = lines.where(is_header).select(
        "file_id", F.transform(split_record(header_text), unquote).alias("names")
    )
    required_names = layout.headers.values()
    num_columns = F.array_size("names")
    is_valid = all_of(
        F.array_size(F.array_remove("names", name)) == num_columns - 1
        for name in required_names
    )
    column_indices = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in required_names)
    )
    return headers.where(is_valid).select(
        "file_id", num_columns.alias("width"), column_indices.alias("places")
    )


def parse_lines(
    lines: DataFrame,
    layout: ExportLayout,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse each non-empty data line into typed values, or set ``reject_reason`` if it is invalid."""
    names = layout.schema.names
    headers = broadcast_if_small(materialize(_parse_valid_headers(lines, layout)))
    raw_cols = {
        name: unquote(F.get("fields", F.get("places", i)))
        for i, name in enumerate(names)
    }
    text_cols = {
        f"{name}_text": null_if_missing(F.col(name), missing_tokens) for name in names
    }
    typed_cols = {
        f.name: parse_value(F.col(f"{f.name}_text"), f.dataType) for f in layout.schema
    }
    records = (
        lines.where((F.col("line_no") != 1) & (F.col("line_text") != ""))
        .join(headers, "file_id", "left")
        .withColumn("fields", split_record(F.col("line_text")))
        .withColumns(raw_cols)
        .withColumns(text_cols)
        .withColumns(typed_cols)
    )
    has_valid_values = all_of(
        F.isnull(f"{name}_text") | F.isnotnull(name) for name in names
    )
    reject_reason = (
        F.when(F.isnull("width"), BAD_HEADER)
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), BAD_RECORD)
        .when(~has_valid_values, BAD_VALUE)
    )
    value_cols = (
        F.when(F.isnull("reject_reason"), F.col(name)).alias(name) for name in names
    )
    return records.withColumn("reject_reason", reject_reason).select(
        "file_id", "line_no", *value_cols, "reject_reason", "line_text"
    )
