"""Small general-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from touchledger.functions.columns import all_of
from touchledger.functions.numbers import sum_or_zero
from touchledger.operators.skew import plan_slices

MAX_BROADCAST_BYTES = "spark.touchledger.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_CELL_BYTES = 8
_KEY_HASH = "_key_hash"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def cast_report_types(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double and integer columns to bigint, as BI tools expect."""
    target_types = {DecimalType: "double", IntegerType: "bigint"}
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(target_types[type(field.dataType)])
            for field in df.schema
            if type(field.dataType) in target_types
        }
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by key without AQE coalescing, for data that is small but costly to process."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on columns with the same names."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _estimate_cell_bytes(field: StructField) -> Column:
    match field.dataType:
        case StringType() | BinaryType():
            return _CELL_BYTES + F.zeroifnull(F.octet_length(field.name))
        case StructType() | ArrayType() | MapType():
            return _CELL_BYTES + F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.lit(_CELL_BYTES)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(stored_df: DataFrame) -> bool:
    """Check whether a stored or checkpointed table fits within the broadcast limit."""
    (size_bytes,) = stored_df.agg(
        sum_or_zero(sum(map(_estimate_cell_bytes, stored_df.schema)))
    ).first()
    return size_bytes <= broadcast_limit(stored_df.sparkSession)


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits; otherwise return it unchanged for a shuffle join.

    Without the hint, Spark would only learn the size after shuffling the large side too.
    """
    return F.broadcast(stored_df) if fits_broadcast(stored_df) else stored_df


def _key_hash(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in key_cols)
    )


def salt_keys(
    df: DataFrame, stored_keys: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys for a shuffle join, returning both sides and any salt columns to join on.

    Skew is detected on the full composite key. A highly active user has one key per touch, so
    salting by user alone would replicate every one of those keys to each of that user's slices.
    """
    df, keys_df = (
        side.withColumn(_KEY_HASH, _key_hash(df, key_cols))
        for side in (df, stored_keys)
    )
    df, keys_df, salt_cols = plan_slices(df, _KEY_HASH).salted(df, keys_df)
    # Force a sort-merge join, or Spark might broadcast the keys based on their compressed size.
    return df.drop(_KEY_HASH), keys_df.drop(_KEY_HASH).hint("merge"), salt_cols


def broadcast_or_salt(
    df: DataFrame, stored_keys: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepare a possibly skewed inner or semi join, returning both sides and any salt columns."""
    if fits_broadcast(stored_keys):
        return df, F.broadcast(stored_keys), []
    df, keys_df, salt_cols = salt_keys(df, stored_keys, *key_cols)
    return apply_bloom_filter(df, stored_keys, *key_cols), keys_df, salt_cols


def filter_by_keys(df: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Filter rows with a null-safe semi join on all columns of ``stored_keys``."""
    df, keys_df, salt_cols = broadcast_or_salt(df, stored_keys, *stored_keys.columns)
    return null_safe_join(df, keys_df, keys_df.columns, "semi").drop(*salt_cols)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``keys_df``.

    The keys are broadcast as a Bloom filter of 64-bit words, bounded by the broadcast limit.
    """
    num_words = broadcast_limit(df.sparkSession) // (2 * _CELL_BYTES)
    if num_words < 1:
        return df, df.limit(0)
    key_hash = _key_hash(df, key_cols)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    bit_positions = (F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6))
    first_bit, second_bit = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep rows that match ``keys_df``, plus a few false positives, without shuffling ``df``."""
    return split_by_bloom_filter(df, keys_df, *key_cols)[0]


def create_local_dataframe(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory columns.

    Using Arrow gives Spark an exact size and avoids starting a Python worker.
    """
    return spark.createDataFrame(pa.table(dict(columns)), schema)
