"""Resumable full refresh that runs cleaning, attribution and publishing in order."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from touchledger import schemas
from touchledger.plans.attribute import read_models, run_attribution
from touchledger.plans.clean import CLEAN_SCHEMAS, run_cleaning
from touchledger.plans.publish import run_publishing
from touchledger.plans.sql_route import JOURNEY_VIEW_STATEMENT
from touchledger.sources import storage
from touchledger.sources.csv_files import ExportFormat
from touchledger.sources.warehouse import Warehouse, read_dataset
from touchledger.taxonomy import LOCAL_ZONE

logger = logging.getLogger(__name__)

STAR_SCHEMAS = {
    "dim_channel": schemas.DIM_CHANNEL,
    "dim_campaign": schemas.DIM_CAMPAIGN,
    "dim_date": schemas.DIM_DATE,
    "fact_attribution": schemas.FACT_ATTRIBUTION,
}
WAREHOUSE_SCHEMAS = CLEAN_SCHEMAS | STAR_SCHEMAS

_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class OutputLayout:
    """Directory layout of the stage outputs under a common root."""

    spark: SparkSession
    root: str
    export_format: str = "parquet"

    @property
    def clean_dir(self) -> str:
        """Directory for the three clean CSV datasets."""
        return f"{self.root}/clean"

    @property
    def warehouse(self) -> Warehouse:
        """Warehouse holding the clean tables and the star schema."""
        return Warehouse(self.spark, f"{self.root}/warehouse")

    @property
    def models_dir(self) -> str:
        """Directory for the CSV output of the three attribution models."""
        return f"{self.root}/attribution_models"

    @property
    def export_dir(self) -> str:
        """Directory for the dashboard datasets."""
        return f"{self.root}/export"

    @property
    def runs_dir(self) -> str:
        """Parent of the numbered run directories, which hold settings and stage reports."""
        return f"{self.root}/runs"

    def stage_outputs(self) -> dict[str, list[str]]:
        """Return the dataset paths that each stage writes."""
        tables_dir = self.warehouse.location
        return {
            "clean": [f"{self.clean_dir}/{name}" for name in CLEAN_SCHEMAS],
            "attribute": [
                *(f"{tables_dir}/{name}" for name in CLEAN_SCHEMAS),
                self.models_dir,
            ],
            "publish": [
                *(f"{tables_dir}/{name}" for name in STAR_SCHEMAS),
                *(
                    f"{self.export_dir}/{name}"
                    for name in [*STAR_SCHEMAS, "kpi_master"]
                ),
            ],
        }

    def kpi_master(self) -> DataFrame:
        """Read the exported per-channel KPIs."""
        location = f"{self.export_dir}/kpi_master"
        return read_dataset(
            self.spark, location, schemas.KPI_MASTER, self.export_format
        )

    def stored_outputs(self) -> dict[str, DataFrame]:
        """Read the nine outputs of a completed refresh."""
        return {
            **{
                name: self.warehouse.load(name, schema)
                for name, schema in WAREHOUSE_SCHEMAS.items()
            },
            "attribution_models": read_models(self.spark, self.models_dir),
            "kpi_master": self.kpi_master(),
        }

    def open_for_sql(self) -> Warehouse:
        """Register the existing tables and the journey view for SQL queries in this session."""
        warehouse = self.warehouse
        for name, schema in WAREHOUSE_SCHEMAS.items():
            if name in CLEAN_SCHEMAS or warehouse.holds(name):
                warehouse.attach(name, schema)
        warehouse.sql(JOURNEY_VIEW_STATEMENT)
        return warehouse


def _can_resume(layout: OutputLayout, run: str, settings: str) -> bool:
    """Check that the run is incomplete, its settings match and completed outputs are intact."""
    spark = layout.spark
    outputs = layout.stage_outputs()
    markers = storage.list_dir(spark, run)
    completed = [stage for stage in outputs if f"{stage}.json" in markers]
    return (
        _SETTINGS_FILE in markers
        and len(completed) < len(outputs)
        and storage.read_text(spark, f"{run}/{_SETTINGS_FILE}") == settings
        and all(
            storage.is_complete(spark, path)
            for stage in completed
            for path in outputs[stage]
        )
    )


def _get_or_create_run_dir(layout: OutputLayout, settings: str, resume: bool) -> str:
    """Return the last run's directory if it can be resumed; otherwise create a new one."""
    last_id = int(max(storage.list_dir(layout.spark, layout.runs_dir), default="0"))
    last_dir, new_dir = (
        f"{layout.runs_dir}/{run_id:06d}" for run_id in (last_id, last_id + 1)
    )
    if resume and _can_resume(layout, last_dir, settings):
        return last_dir
    storage.write_text_atomic(layout.spark, f"{new_dir}/{_SETTINGS_FILE}", settings)
    return new_dir


def run_refresh(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    *,
    resume: bool = True,
    zone: str = LOCAL_ZONE,
    style: ExportFormat = ExportFormat(),
    export_format: str = "parquet",
) -> dict[str, dict]:
    """Run the three stages, each on the previous stage's output, and return their reports.

    A stage's report is stored after its last write and serves as its completion marker. An
    interrupted run resumes at its first incomplete stage, unless ``resume`` is false, the input
    exports have changed, or a completed stage's output is damaged. After a completed run, the next
    one overwrites all outputs.
    """
    layout = OutputLayout(spark, output_dir, export_format)
    stages = {
        "clean": lambda: run_cleaning(spark, raw_dir, layout.clean_dir, zone, style),
        "attribute": lambda: run_attribution(
            layout.clean_dir, layout.warehouse, layout.models_dir
        ),
        "publish": lambda: run_publishing(
            layout.warehouse, layout.export_dir, export_format
        ),
    }
    hashes = [
        storage.hash_file_metadata(spark, f"{raw_dir}/{name}")
        for name in style.file_names
    ]
    settings = {"input": raw_dir, "exports": hashes, "zone": zone, **asdict(style)}
    run_dir = _get_or_create_run_dir(layout, json.dumps(settings), resume)
    reports = {}
    for name, stage in stages.items():
        marker = f"{run_dir}/{name}.json"
        if storage.exists(spark, marker):
            logger.info("stage %s is finished already", name)
        else:
            storage.write_text_atomic(
                spark, marker, json.dumps(asdict(stage()), default=str)
            )
        reports[name] = json.loads(storage.read_text(spark, marker))
    return reports
