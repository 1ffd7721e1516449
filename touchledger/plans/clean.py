"""Stage one: clean the three raw CSV exports and write them as CSV datasets."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchledger import schemas
from touchledger.operators.cleaning import clean_sources
from touchledger.operators.profiling import count_missing_cells
from touchledger.plans.concurrency import run_concurrently
from touchledger.sources.csv_files import (
    ExportFormat,
    should_compress,
    read_csv,
    read_export,
    write_csv,
)
from touchledger.sources.layouts import EXPORTS
from touchledger.sources.storage import write_schema, read_schema
from touchledger.taxonomy import LOCAL_ZONE

logger = logging.getLogger(__name__)

CLEAN_SCHEMAS = {
    "touchpoints": schemas.TOUCHPOINTS,
    "conversions": schemas.CONVERSIONS,
    "ad_spend": schemas.AD_SPEND,
}


@dataclass(frozen=True)
class CleaningCounts:
    """One source's row counts before and after cleaning, and its remaining missing values."""

    raw_rows: int
    clean_rows: int
    missing_values: int


@dataclass(frozen=True)
class CleaningReport:
    """The counts for each clean dataset, and the number of duplicate touches removed."""

    data_sets: dict[str, CleaningCounts]
    duplicates_removed: int


def _write_with_counts(
    raw: DataFrame, clean: DataFrame, location: str, zone: str
) -> CleaningCounts:
    """Write a clean dataset, counting its rows and missing values in the same pass."""
    spark = clean.sparkSession
    observation = Observation()
    raw_rows = raw.count()
    metrics = (
        F.count("*").alias("rows"),
        count_missing_cells(clean.schema).alias("missing"),
    )
    write_csv(
        clean.observe(observation, *metrics),
        location,
        zone,
        gzip=should_compress(spark, raw_rows),
    )
    write_schema(spark, location, clean.schema)
    return CleaningCounts(raw_rows, observation.get["rows"], observation.get["missing"])


def write_clean_data(
    touch_log: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    clean_dir: str,
    zone: str = LOCAL_ZONE,
) -> CleaningReport:
    """Clean the three typed sources and overwrite the datasets in ``clean_dir``."""
    sources = (touch_log, orders, spend)
    counts = run_concurrently(
        touch_log.sparkSession,
        {
            name: partial(_write_with_counts, raw, clean, f"{clean_dir}/{name}", zone)
            for raw, (name, clean) in zip(
                sources, clean_sources(*sources, zone).items()
            )
        },
    )
    touch_counts = counts["touchpoints"]
    report = CleaningReport(counts, touch_counts.raw_rows - touch_counts.clean_rows)
    logger.info("cleaned into %s: %s", clean_dir, report)
    return report


def run_cleaning(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    zone: str = LOCAL_ZONE,
    export_format: ExportFormat = ExportFormat(),
) -> CleaningReport:
    """Clean the three exports in ``raw_dir``, whose timestamps are local times in ``zone``.

    Existing output is only overwritten if all three can be read.
    """
    raw = run_concurrently(
        spark,
        {
            layout.name: partial(
                read_export, spark, f"{raw_dir}/{file_name}", layout, export_format
            )
            for layout, file_name in zip(EXPORTS, export_format.file_names, strict=True)
        },
    )
    return write_clean_data(*raw.values(), clean_dir, zone)


def read_clean(spark: SparkSession, clean_dir: str, name: str) -> DataFrame:
    """Read a clean dataset by name, with timestamps in UTC."""
    location = f"{clean_dir}/{name}"
    schema = read_schema(spark, location, CLEAN_SCHEMAS[name])
    return read_csv(spark, location, schema, with_offsets=True)
