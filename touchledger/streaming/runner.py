"""Utilities for reading input files as a stream and starting streaming queries.

These queries use no watermark because late rows must always be included. Their state therefore
grows with the data and is stored in RocksDB rather than on the heap.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from touchledger.session import settings
from touchledger.sources.keyed_table import KeyedTable

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Recursively read a folder's Parquet files as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(folder, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint, trigger and state partition settings for a streaming query.

    Without an ``interval``, the query processes all available data and stops. In either mode,
    restarting with the same checkpoint resumes where it left off. Spark fixes the number of state
    ``partitions`` on the first run; it defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query captures its config at startup. Session settings override these defaults.
        conf = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_CONF.items()
        }
        if self.partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.partitions)
        with settings(spark, conf):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def append(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append each row exactly once to a Parquet table."""
        writer = df.writeStream.format("parquet").option("path", path)
        return self._start(df.sparkSession, writer)

    def merge(
        self,
        df: DataFrame,
        table: KeyedTable,
        apply_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``apply_batch``.

        The callback must commit the batch ID to the table as its last step. An already committed
        batch is a replay after a restart: it is still computed to rebuild the streaming state,
        but is not applied again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(batch_df, batch_id)

        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, writer)

    def upsert(self, aggregated_df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Keep a table in sync with a streaming aggregation by upserting the changed groups."""
        return self.merge(aggregated_df, table, table.upsert, "update")
