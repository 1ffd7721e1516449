"""Stage two: load clean data into tables, register the journey view and attribute revenue."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger import schemas
from touchledger.operators.attribution import attribution_models
from touchledger.operators.credit import credit_from_touchpoints
from touchledger.operators.journeys import plan_touchpoint_slices, user_journeys
from touchledger.operators.profiling import row_counts
from touchledger.plans.clean import CLEAN_SCHEMAS, read_clean
from touchledger.plans.concurrency import run_concurrently
from touchledger.sources.csv_files import read_csv, write_csv
from touchledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

JOURNEY_VIEW = "user_journeys"


@dataclass(frozen=True)
class AttributionReport:
    """The row count of each table that was loaded."""

    table_rows: dict[str, int]


def save_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Create or replace tables concurrently, and return the saved tables by name."""
    jobs = {name: partial(warehouse.save, name, df) for name, df in tables.items()}
    return run_concurrently(warehouse.spark, jobs)


def register_journey_view(journeys: DataFrame) -> DataFrame:
    """Create or replace the temporary view ``user_journeys``, and return it."""
    journeys.createOrReplaceTempView(JOURNEY_VIEW)
    return journeys.sparkSession.table(JOURNEY_VIEW)


def write_models(channel_credit: DataFrame, location: str) -> None:
    """Overwrite the CSV results of the three models, sorted by model and descending revenue."""
    models = attribution_models(channel_credit)
    write_csv(
        models.orderBy("model", F.desc("attributed_revenue"), "channel"), location
    )


def read_models(spark: SparkSession, location: str) -> DataFrame:
    """Read the CSV results of the three attribution models."""
    return read_csv(spark, location, schemas.ATTRIBUTION_MODELS)


def run_attribution(
    clean_dir: str, warehouse: Warehouse, models_dir: str
) -> AttributionReport:
    """Load the clean data into the warehouse, and write the three models' results as CSV."""
    datasets = {
        name: read_clean(warehouse.spark, clean_dir, name) for name in CLEAN_SCHEMAS
    }
    tables = save_tables(warehouse, datasets)
    report = AttributionReport(row_counts(tables))
    logger.info("loaded into %s: %s", warehouse.location, report)

    touchpoints = tables["touchpoints"]
    conversions = tables["conversions"]
    slice_plan = plan_touchpoint_slices(touchpoints)
    register_journey_view(user_journeys(touchpoints, conversions, slice_plan))
    # The view is for analysts; credit is the same without expanding its touch-conversion pairs.
    credit = credit_from_touchpoints(
        touchpoints, conversions, "channel", slicing=slice_plan
    )
    write_models(credit, models_dir)
    return report
