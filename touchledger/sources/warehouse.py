"""Parquet catalog tables for analysts and file-based datasets for BI tools."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchledger.sources.csv_files import read_csv, write_csv
from touchledger.sources.storage import (
    PARQUET_CODEC,
    WRITE_OPTIONS,
    absolute,
    is_complete,
    write_schema,
    read_schema,
    require_complete,
    require_replaceable,
)

FILE_FORMATS = ("parquet", "csv")

_MAX_FILES_PER_DIR = 10_000
_PARQUET_WRITE_OPTIONS = {**WRITE_OPTIONS, "compression": PARQUET_CODEC}


@dataclass(frozen=True)
class Warehouse:
    """External tables in the session's current database, stored under one root location.

    The files are the source of truth, so later sessions can read them without a shared metastore.
    """

    spark: SparkSession
    location: str

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table and return a DataFrame backed by the written files."""
        require_replaceable(self.spark, self._folder(name))
        if partition_by:
            # Rebalance to write few files per partition while letting AQE split skewed partitions.
            rows = rows.hint("rebalance", *partition_by)
        self.spark.catalog.dropTempView(name)
        writer = rows.write.options(**_PARQUET_WRITE_OPTIONS, path=self._folder(name))
        writer.saveAsTable(name, "parquet", "overwrite", list(partition_by))
        write_schema(self.spark, self._folder(name), rows.schema)
        return read_dataset(self.spark, self._folder(name), rows.schema)

    def holds(self, name: str) -> bool:
        """Return whether the table's files exist and were fully written."""
        return is_complete(self.spark, self._folder(name))

    def load(self, name: str, default_schema: StructType) -> DataFrame:
        """Read a table's files; raise ``InputError`` if they are missing or incomplete."""
        table_dir = self._folder(name)
        return read_dataset(
            self.spark, table_dir, read_schema(self.spark, table_dir, default_schema)
        )

    def attach(self, name: str, default_schema: StructType) -> None:
        """Register a table from another session as a temp view, which the next save drops."""
        self.load(name, default_schema).createOrReplaceTempView(name)

    def sql(self, text: str, **parameters: object) -> DataFrame:
        """Run a SQL statement against the tables and views, binding its ``:name`` parameters."""
        return self.spark.sql(text, parameters or None)

    def _folder(self, name: str) -> str:
        # The catalog would resolve a relative path against Spark's own warehouse directory.
        return absolute(self.spark, f"{self.location}/{name}")


def read_dataset(
    spark: SparkSession, location: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a fully written Parquet or CSV dataset, with columns in schema order."""
    if file_format == "csv":
        return read_csv(spark, location, schema).select(*schema.names)
    require_complete(spark, location)
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def write_data_set(
    rows: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a Parquet or CSV dataset and return a DataFrame backed by the written files."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    if file_format == "csv":
        write_csv(rows, location, partition_by=partition_by)
    else:
        require_replaceable(rows.sparkSession, location)
        rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            location, "overwrite", list(partition_by)
        )
    return read_dataset(rows.sparkSession, location, rows.schema, file_format)


def write_sorted_csv(rows: DataFrame, location: str, sort_col: str) -> DataFrame:
    """Write rows already sorted by ``sort_col`` as CSV files whose path order preserves the sort.

    Part numbers are only padded to five digits, so files go into zero-padded range directories.
    """
    range_id = F.format_string(
        "%06d", F.floor(F.spark_partition_id() / _MAX_FILES_PER_DIR)
    )
    sorted_df = rows.withColumn("range", range_id).sortWithinPartitions(
        "range", sort_col
    )
    return write_data_set(sorted_df, location, "csv", ["range"]).drop("range")
