"""Lossless I/O for CSV with headers, preserving whitespace, line breaks, empty strings and nulls."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from touchledger import schemas
from touchledger.errors import InputError
from touchledger.functions.parsing import null_if_missing, parse_float_text, parse_value
from touchledger.functions.times import epoch_micros, from_epoch_micros
from touchledger.sources.layouts import EXPORTS, ExportLayout
from touchledger.sources.storage import (
    WRITE_OPTIONS,
    exists,
    require_complete,
    require_replaceable,
    stage_as_parquet,
)

MAX_PLAIN_CSV_ROWS = "spark.touchledger.maxPlainCsvRows"

_DEFAULT_MAX_PLAIN_CSV_ROWS = 1_000_000
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT_OPTIONS,
    **WRITE_OPTIONS,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    # Empty fields are always null; a Unicode noncharacter sentinel keeps a quoted "" non-null.
    "nullValue": "\uffff\ufffe",
}
_CORRUPT_RECORD_COLUMN = "_broken_record"
_ERROR_COLUMN = "_problem"


@dataclass(frozen=True)
class ExportFormat:
    """Format options for a shop's CSV exports.

    ``missing_tokens`` are strings to read as null. Disable ``multiline`` when no field contains
    a line break, so that large files can be split across tasks. ``file_names`` are the files or
    directories containing the touch, order and spend exports.

    ``text_ids`` reads IDs such as ``U123`` as strings, so they sort lexicographically.
    ``float_numbers`` accepts ``19.999`` as an amount and ``450000.0`` as a count. ``extra_columns``
    passes undeclared columns through to the cleaned data as strings named ``extra_<header>``.
    """

    missing_tokens: Sequence[str] = ()
    time_format: str | None = None
    multiline: bool = True
    file_names: Sequence[str] = tuple(f"{layout.name}.csv" for layout in EXPORTS)
    text_ids: bool = False
    float_numbers: bool = False
    extra_columns: bool = False


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]


def should_compress(spark: SparkSession, row_count: int) -> bool:
    """Return whether the row count exceeds the plain CSV limit (by default, roughly a spreadsheet's)."""
    return row_count > int(
        spark.conf.get(MAX_PLAIN_CSV_ROWS, str(_DEFAULT_MAX_PLAIN_CSV_ROWS))
    )


def write_csv(
    df: DataFrame,
    location: str,
    time_zone: str | None = None,
    partition_by: Sequence[str] = (),
    gzip: bool = False,
) -> None:
    """Write a DataFrame as CSV, overwriting the dataset at ``location``.

    If ``time_zone`` is set, timestamps are treated as UTC and written in that zone with an offset.
    """
    require_replaceable(df.sparkSession, location)
    timestamp_cols = _get_timestamp_columns(df.schema) if time_zone else []
    df = df.withColumns(
        {name: F.timestamp_micros(epoch_micros(name)) for name in timestamp_cols}
    )
    writer = df.write.options(
        **_CSV_WRITE_OPTIONS, timeZone=time_zone or "UTC"
    ).partitionBy(list(partition_by))
    writer.csv(location, mode="overwrite", compression="gzip" if gzip else None)


def read_csv(
    spark: SparkSession, location: str, schema: StructType, with_offsets: bool = False
) -> DataFrame:
    """Read a complete dataset from :func:`write_csv`. ``with_offsets`` converts timestamps to UTC."""
    require_complete(spark, location)
    timestamp_cols = _get_timestamp_columns(schema) if with_offsets else []
    fields = [
        StructField(f.name, TimestampType()) if f.name in timestamp_cols else f
        for f in schema
    ]
    df = spark.read.options(**_CSV_READ_OPTIONS, mode="FAILFAST").csv(
        location, StructType(fields)
    )
    return df.withColumns(
        {name: from_epoch_micros(F.unix_micros(name)) for name in timestamp_cols}
    )


def _read_as_strings(
    spark: SparkSession, location: str, layout: ExportLayout, style: ExportFormat
) -> DataFrame:
    """Validate the export's header and read its columns as strings under their canonical names."""
    not_found_error = InputError(
        f"the {layout.name} export is missing: no file at {location}"
    )
    if not exists(spark, location):
        raise not_found_error
    options = {
        **_CSV_READ_OPTIONS,
        "multiLine": style.multiline,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    try:
        headers = spark.read.options(**options).csv(location).columns
    except AnalysisException as error:
        raise not_found_error from error
    missing_headers = [
        header for header in layout.headers.values() if header not in headers
    ]
    if missing_headers:
        raise InputError(
            f"{location} lacks the column(s) {missing_headers}; its header has {headers}"
        )
    raw_schema = StructType(
        [StructField(name, StringType()) for name in [*headers, _CORRUPT_RECORD_COLUMN]]
    )
    return layout.to_clean_names(
        spark.read.options(**options).csv(location, raw_schema)
    )


def _sanitize_extra_columns(extra_df: DataFrame) -> list[Column]:
    """Alias the columns to unique, prefixed names that need no quoting in SQL."""
    columns_by_name = {}
    for header in extra_df.columns:
        name = schemas.EXTRA_PREFIX + re.sub(r"[^a-z0-9]+", "_", header.lower())
        while name in columns_by_name:
            name += "_"
        columns_by_name[name] = F.col(f"`{header.replace('`', '``')}`").alias(name)
    return list(columns_by_name.values())


def _cast_and_validate(
    raw_df: DataFrame, layout: ExportLayout, style: ExportFormat
) -> DataFrame:
    """Cast columns to their declared types and add each row's first validation error, if any."""
    columns = []
    error_exprs = [F.concat(F.lit("broken record "), _CORRUPT_RECORD_COLUMN)]
    id_type = StringType() if style.text_ids else LongType()
    for field in schemas.with_id_type(layout.schema, id_type):
        text = null_if_missing(F.col(field.name), style.missing_tokens)
        value = parse_value(
            text, field.dataType, signed=True, time_format=style.time_format
        )
        if style.float_numbers and isinstance(field.dataType, NumericType):
            value = parse_float_text(text, field.dataType)
        error_message = F.format_string(
            f"unreadable {layout.headers[field.name]} '%s'", text
        )
        columns.append(value.alias(field.name))
        error_exprs.append(F.when((text != "") & value.isNull(), error_message))
    if style.extra_columns:
        columns += _sanitize_extra_columns(
            raw_df.drop(*layout.schema.names, _CORRUPT_RECORD_COLUMN)
        )
    return raw_df.select(*columns, F.coalesce(*error_exprs).alias(_ERROR_COLUMN))


def read_export(
    spark: SparkSession,
    location: str,
    layout: ExportLayout,
    style: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Read a raw export with strict validation, applying the layout's column names and types.

    Columns are matched by header and may be in any order, but all files must share one header.
    The files are parsed once and staged as Parquet. A missing column, malformed record or
    unparseable value raises :class:`InputError` before the caller overwrites any output.
    """
    observation = Observation()
    error_metrics = F.count(_ERROR_COLUMN).alias("bad_rows"), F.min(
        _ERROR_COLUMN
    ).alias("example")
    try:
        typed_df = _cast_and_validate(
            _read_as_strings(spark, location, layout, style), layout, style
        )
        staged_df = stage_as_parquet(typed_df.observe(observation, *error_metrics))
    except Py4JJavaError as error:
        if "CSV header" not in str(error):
            raise
        raise InputError(f"the files in {location} have different headers") from error
    bad_row_count = observation.get["bad_rows"]
    sample_error = observation.get["example"]
    if bad_row_count:
        raise InputError(
            f"{location} has {bad_row_count:,} bad row(s), such as: {sample_error}"
        )
    return staged_df.drop(_ERROR_COLUMN)
