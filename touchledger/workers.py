"""Utilities for running NumPy and Arrow transformations in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchledger.sources.storage import write_bytes_atomic, new_work_dir

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

_contexts_with_package = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, so no installation is needed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        archive_path = f"{new_work_dir(spark, package_dir.name)}.zip"
        write_bytes_atomic(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    transform: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Map each partition with a function that takes Arrow batches and yields named arrays."""
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def transform_and_cast(batches: Batches) -> Batches:
        for columns in transform(batches):
            batch = pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            )
            if batch.num_rows:
                yield batch.cast(arrow_schema)

    return df.mapInArrow(transform_and_cast, schema)


def rebatch(batches: Batches, batch_size: int) -> Batches:
    """Regroup rows into batches of ``batch_size``; only the last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + batch.num_rows >= batch_size:
            yield pa.concat_batches([*buffer, batch[: batch_size - buffered_rows]])
            buffer, buffered_rows, batch = [], 0, batch[batch_size - buffered_rows :]
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.concat_batches(buffer)
