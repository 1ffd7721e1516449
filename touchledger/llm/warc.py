"""Write and read indexed WARC archives.

The writer stores each record's archive, offset, length, URL and digest in a Parquet index. The
reader takes any subset of that index, sorts it by location and coalesces nearby records into one
byte-range read, so the cost scales with the selection rather than the size of the archives.

Each task attempt writes uniquely named archives, and only successful attempts commit their index
entries. Orphaned files from a lost executor are therefore never read.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.errors import InputError
from touchledger.llm.documents import bytes_or_empty, text_chunks
from touchledger.llm.warc_records import (
    Capture,
    encode_base32,
    decode_record,
    encode_record,
)
from touchledger.operators.skew import lookup_join
from touchledger.sources.storage import (
    WRITE_OPTIONS,
    ScratchDirectory,
    absolute,
    require_complete,
)
from touchledger.workers import Batches, Columns, map_batches

LOCATION_COLUMNS = ("archive", "offset", "length")

_METADATA_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_digest string, payload_bytes bigint"
)
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, archive string, offset bigint, length bigint"
_RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"
_MIN_ID = -(2**63)


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(folder, safe=":/@").replace("s3a://", "s3://", 1))


def _write_partition(
    batches: Batches, folder: str, date: str, archive_bytes: int, level: int
) -> Iterator[Columns]:
    fs, path = _resolve_file_system(folder)
    chunks = text_chunks(batches, "payload")
    for first_chunk in chunks:
        archive = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{archive}", compression=None) as out:
            for batch in chain([first_chunk], chunks):
                entries = [
                    _append_record(out, page, date, level) for page in batch.to_pylist()
                ]
                archive_names = pa.repeat(archive, len(entries))
                yield pa.RecordBatch.from_pylist(entries).append_column(
                    "archive", archive_names
                )
                if out.tell() >= archive_bytes:
                    break


def _append_record(out: pa.NativeFile, page: dict, date: str, level: int) -> dict:
    """Write a page's record and return its index entry."""
    digest = encode_base32(page["digest"])
    response = page["response"]
    capture = Capture(page["page_id"], page["url"], digest)
    original = response and Capture(response["place"], response["url"], digest)
    offset = out.tell()
    out.write(encode_record(capture, page["payload"], original, date, level))
    return {
        "page_id": capture.page_id,
        "url": capture.url,
        "record_type": "revisit" if original else "response",
        "refers_to": original and original.page_id,
        "payload_digest": digest,
        "payload_bytes": len(page["payload"]),
        "offset": offset,
        "length": out.tell() - offset,
    }


def _find_revisits(
    captures: DataFrame, min_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the ``place``, ``digest`` and referenced ``response`` of each revisit."""
    eligible = captures.where(F.length("payload") >= min_bytes)
    digests = scratch.store(eligible.select("place", "url", "digest"))
    responses = digests.groupBy("digest").agg(
        F.max(F.struct("place", "url")).alias("response"), F.count("*").alias("copies")
    )
    responses = scratch.store(responses.where(F.col("copies") > 1))
    duplicates = lookup_join(digests, responses, "digest")
    revisits = duplicates.where(F.col("place") < F.col("response.place"))
    return scratch.store(revisits.select("place", "digest", "response").distinct())


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per page to ``folder``/archives, index them, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is stored as a response and the others as revisits that refer to it. Rows tied for
    the largest id, such as duplicate rows, are all responses; null ids sort first. Null html becomes
    an empty payload, the header for a null URL is omitted, and other columns are ignored. Empty
    input produces an empty index. Fails if the folder already contains an index.
    """
    spark = pages.sparkSession
    page_id = F.col("page_id").cast("bigint")
    captures = pages.select(
        page_id.alias("page_id"),
        F.coalesce(page_id, F.lit(_MIN_ID)).alias("place"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.unhex(F.sha1(bytes_or_empty("html"))).alias("digest"),
        bytes_or_empty("html").alias("payload"),
    )
    write_fn = partial(
        _write_partition,
        folder=absolute(spark, f"{folder}/archives"),
        date=f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
        level=compression_level,
    )
    with ScratchDirectory(spark, "warc") as scratch:
        revisits = _find_revisits(captures, min_revisit_bytes, scratch)
        index = map_batches(
            captures.join(revisits, ["place", "digest"], "left"),
            write_fn,
            _INDEX_SCHEMA,
        )
        index.write.options(**WRITE_OPTIONS).parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's archive index, which can be filtered and passed to :func:`read_records`."""
    require_complete(spark, f"{folder}/index")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def coalesce_ranges(
    locations: Iterable[tuple[str, int, int]], max_gap: int, max_read: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Coalesce sorted record locations, yielding ``(archive, [(offset, length), ...])`` per read."""
    current_archive, ranges = None, []
    for archive, offset, length in locations:
        if ranges and (
            archive != current_archive
            or offset - sum(ranges[-1]) > max_gap
            or max(offset + length - ranges[0][0], length * len(ranges)) > max_read
        ):
            yield current_archive, ranges
            ranges = []
        current_archive = archive
        ranges.append((offset, length))
    if ranges:
        yield current_archive, ranges


def _read_partition(
    batches: Batches, folder: str, max_gap: int, max_read: int
) -> Iterator[Columns]:
    fs, path = _resolve_file_system(folder)
    locations = (
        location for batch in batches for location in zip(*batch.to_pydict().values())
    )
    for archive, ranges in coalesce_ranges(locations, max_gap, max_read):
        start = ranges[0][0]
        with fs.open_input_file(f"{path}/{archive}") as source:
            content = memoryview(source.read_at(sum(ranges[-1]) - start, start))
        records = [
            decode_record(content[offset - start :][:length])
            for offset, length in ranges
        ]
        for record, (offset, _) in zip(records, ranges):
            payload = record["payload"]
            if (
                payload
                and encode_base32(hashlib.sha1(payload).digest())
                != record["payload_digest"]
            ):
                raise InputError(
                    f"the payload at byte {offset} of {archive} has another digest"
                )
        yield pa.RecordBatch.from_pylist(records)


def read_records(
    selection: DataFrame, folder: str, max_gap: int = 1 << 16, max_read: int = 1 << 22
) -> DataFrame:
    """Read and parse the WARC records referenced by the selected index rows.

    A response includes its ``payload``, verified against its digest. A revisit has only the
    payload's size and digest, and the page it ``refers_to``. Records at most ``max_gap`` bytes
    apart are fetched together, up to ``max_read`` bytes at a time.
    """
    archive_dir = absolute(selection.sparkSession, f"{folder}/archives")
    # Index rows are far smaller than their records, so fix the partition count to prevent AQE
    # from coalescing these partitions.
    n_partitions = int(selection.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = selection.select(*LOCATION_COLUMNS).repartition(
        n_partitions, "archive", F.floor(F.col("offset") / max_read)
    )
    read_fn = partial(
        _read_partition, folder=archive_dir, max_gap=max_gap, max_read=max_read
    )
    return map_batches(
        locations.sortWithinPartitions(*LOCATION_COLUMNS), read_fn, _RECORD_SCHEMA
    )
