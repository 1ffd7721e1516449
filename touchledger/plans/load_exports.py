"""Load raw exports, writing accepted rows to a typed table and quarantining rejected lines."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.cleaning import completed_conversions
from touchledger.operators.credit import credit_by
from touchledger.operators.frames import union_by_name
from touchledger.operators.profiling import row_counts
from touchledger.plans.attribute import read_models, write_models
from touchledger.plans.concurrency import run_concurrently
from touchledger.plans.publish import export_tables
from touchledger.sources.csv_lines import parse_lines
from touchledger.sources.layouts import CRM_EXPORT, TOUCH_EXPORT, ExportLayout
from touchledger.sources.storage import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedExport:
    """The accepted and rejected rows written by a load, with a line count for each."""

    accepted: DataFrame
    rejected: DataFrame
    line_counts: dict[str, int]

    def outcomes(self) -> DataFrame:
        """Return every line with either its parsed values or its ``reject_reason``."""
        return union_by_name([self.accepted, self.rejected.drop("line_text")])


def load_export(
    lines: DataFrame, layout: ExportLayout, output_dir: str
) -> LoadedExport:
    """Parse lines and overwrite ``accepted`` and ``rejected`` in ``output_dir/<layout.name>``."""
    parsed = materialize(parse_lines(lines, layout))
    is_accepted = F.isnull("reject_reason")
    tables = {
        "accepted": parsed.where(is_accepted).drop("reject_reason", "line_text"),
        "rejected": parsed.where(~is_accepted).drop(*layout.schema.names),
    }
    written = export_tables(tables, f"{output_dir}/{layout.name}")
    loaded = LoadedExport(**written, line_counts=row_counts(written))
    logger.info("loaded %s: %s", layout.name, loaded.line_counts)
    return loaded


def attribute_exports(
    touch_lines: DataFrame, order_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Load both exports, quarantining bad lines, then write and return the three models' credit."""
    spark = touch_lines.sparkSession
    touches, orders = run_concurrently(
        spark,
        {
            "touches": partial(load_export, touch_lines, TOUCH_EXPORT, output_dir),
            "orders": partial(load_export, order_lines, CRM_EXPORT, output_dir),
        },
    ).values()
    credit = credit_by(
        touches.accepted, completed_conversions(orders.accepted), "channel"
    )
    write_models(credit, f"{output_dir}/attribution_models")
    return read_models(spark, f"{output_dir}/attribution_models")
