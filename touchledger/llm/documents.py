"""Utilities for keying documents, running Arrow UDFs on their text, and joining results back."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from touchledger.llm.arrays import CHUNK_BYTES, chunk_slices, lengths_to_offsets
from touchledger.workers import Batches, distribute_package

# The document key is the document id (nulls sort last) plus a hash of the text.
KEY = ("doc", "variant")
KEY_SCHEMA = "doc bigint, variant bigint"

_MAX_ID = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def bytes_or_empty(col_name: str = "text") -> Column:
    """Return the column as binary, replacing null with empty bytes."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b""))


def key_columns() -> list[Column]:
    """Return the :data:`KEY` columns, derived from ``doc_id`` and ``text``."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return [doc_id.alias("doc"), F.xxhash64("text").alias("variant")]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_result"
    while name in existing_names:
        name += "_"
    return name


def _sizes(values: pa.Array) -> pa.Array:
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (pc.list_value_length if is_list else pc.binary_length)(values)


def text_chunks(batches: Batches, col_name: str = "text") -> Batches:
    """Split batches into chunks whose text is small enough to process at once."""
    for batch in batches:
        for row_slice in chunk_slices(
            lengths_to_offsets(_sizes(batch[col_name]).to_numpy())
        ):
            yield batch[row_slice]


def chunked_udf(
    func: Callable[..., pa.Array | dict],
    result_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on Arrow arrays, about ``chunk_bytes`` at a time.

    ``func`` must return one value per row: an array, or a dict of arrays for a struct's fields.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def cast_result(values: pa.Array | dict) -> pa.Array:
        if isinstance(values, dict):
            values = pa.record_batch(
                {field.name: values[field.name] for field in arrow_type}
            )
            values = values.to_struct_array()
        return values.cast(arrow_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(
            lengths_to_offsets(_sizes(columns[0]).to_numpy()), chunk_bytes
        )
        results = [
            cast_result(func(*(column[rows] for column in columns))) for rows in slices
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(apply_in_chunks, result_type)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    distribute_package(df.sparkSession)
    temp_col = unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def _with_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the :data:`KEY` columns under temporary names, to avoid shuffling text to hash it."""
    key_cols = []
    for column in key_columns():
        key_cols.append(unused_column_name(docs))
        docs = docs.withColumn(key_cols[-1], column)
    return docs, key_cols


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join documents to ``findings``, which must have at most one row per :data:`KEY`.

    Returns the joined DataFrame and the name of the struct column that holds the findings.
    """
    keyed, key_cols = _with_key(docs)
    name = unused_column_name(keyed)
    on = [F.col(key_col) == F.col(name)[field] for key_col, field in zip(key_cols, KEY)]
    return (
        keyed.join(findings.select(F.struct("*").alias(name)), on, how).drop(*key_cols),
        name,
    )


def sample_by_hash(df: DataFrame, size: int, total_rows: int) -> DataFrame:
    """Deterministically sample at most ``size`` distinct rows out of ``total_rows``.

    Rows are filtered by hash first, so the shuffle stays small regardless of the number of tasks.
    """
    unit_hash = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    return (
        df.where(unit_hash * total_rows <= 2 * size)
        .distinct()
        .orderBy(unit_hash)
        .limit(size)
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose :data:`KEY` is not in ``excluded_keys``."""
    return join_findings(docs, excluded_keys.select(*KEY).distinct(), "anti")[0]


def select_one_row_per_key(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one full document row for each :data:`KEY` in ``selected``.

    Each task deduplicates its rows before the shuffle, so a hot key cannot cause skew.
    """
    keyed, keys = _with_key(docs)
    rank_col = unused_column_name(keyed)
    window = Window.partitionBy(*keys).orderBy(*keys)
    deduped = keyed.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) == 1
    )
    # Use an inner join: Spark would push a semi join, and its shuffle, below the window.
    return deduped.join(selected.select(*KEY).distinct().toDF(*keys), keys).drop(
        *keys, rank_col
    )
