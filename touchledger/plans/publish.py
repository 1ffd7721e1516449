"""Publishing (stage 3): build, store and export channel KPIs and the star schema for dashboards."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.weights import model_weights
from touchledger.operators import star
from touchledger.operators.credit import credit_from_journeys
from touchledger.operators.journeys import user_journeys
from touchledger.operators.kpis import kpi_master, overall_kpis
from touchledger.operators.profiling import row_counts
from touchledger.plans.attribute import register_journey_view
from touchledger.plans.clean import CLEAN_SCHEMAS
from touchledger.plans.concurrency import run_concurrently
from touchledger.sources.warehouse import Warehouse, write_data_set

logger = logging.getLogger(__name__)

_PARTITIONS = {"fact_attribution": ["date_value"]}


@dataclass(frozen=True)
class PublishReport:
    """The overall KPIs and the row count of each exported dataset."""

    headline: dict[str, object]
    exported_rows: dict[str, int]


def write_fact_table(warehouse: Warehouse, journeys: DataFrame) -> DataFrame:
    """Create or replace ``fact_attribution``, partitioned by date to enable partition pruning."""
    fact = star.fact_attribution(journeys)
    return warehouse.save("fact_attribution", fact, _PARTITIONS["fact_attribution"])


def write_star_schema(
    warehouse: Warehouse, touchpoints: DataFrame, journeys: DataFrame
) -> dict[str, DataFrame]:
    """Create or replace the fact table and its three dimensions, and return the stored tables."""
    spark = warehouse.spark
    return run_concurrently(
        spark,
        {
            "fact_attribution": lambda: write_fact_table(warehouse, journeys),
            "dim_channel": lambda: warehouse.save(
                "dim_channel", star.dim_channel(spark)
            ),
            "dim_campaign": lambda: warehouse.save(
                "dim_campaign", star.dim_campaign(touchpoints)
            ),
            "dim_date": lambda: warehouse.save("dim_date", star.dim_date(touchpoints)),
        },
    )


def export_tables(
    tables: Mapping[str, DataFrame], export_dir: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write one dataset per table to ``export_dir`` and return the written data.

    In Parquet, the fact table stays partitioned by date. CSV output is unpartitioned so that each
    file contains every column.
    """
    partition_cols = _PARTITIONS if file_format == "parquet" else {}
    write_tasks = {
        name: partial(
            write_data_set,
            df,
            f"{export_dir}/{name}",
            file_format,
            partition_cols.get(name, ()),
        )
        for name, df in tables.items()
    }
    return run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)


def run_publishing(
    warehouse: Warehouse, export_dir: str, file_format: str = "parquet"
) -> PublishReport:
    """Build the star schema from the stored clean tables and export it with ``kpi_master``.

    Touches and conversions are joined only once, to build the fact table. Channel KPIs are then
    aggregated from the stored fact rows.
    """
    touchpoints, conversions, spend = (
        warehouse.load(*table) for table in CLEAN_SCHEMAS.items()
    )
    journeys = register_journey_view(user_journeys(touchpoints, conversions))
    results = run_concurrently(
        warehouse.spark,
        {
            "star": lambda: write_star_schema(warehouse, touchpoints, journeys),
            "headline": lambda: overall_kpis(spend, conversions).first().asDict(),
        },
    )
    weighted_fact = results["star"]["fact_attribution"].withColumns(model_weights())
    kpis = kpi_master(spend, credit_from_journeys(weighted_fact, "channel"))
    tables = results["star"] | {
        "kpi_master": kpis.orderBy(F.desc("total_spend"), "channel")
    }
    exported = export_tables(tables, export_dir, file_format)
    report = PublishReport(results["headline"], row_counts(exported))
    logger.info("published to %s: %s", export_dir, report)
    return report
