"""Parquet input tables, each stored as a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchledger import schemas
from touchledger.errors import InputError
from touchledger.operators.cleaning import completed_conversions, current_spend
from touchledger.sources.storage import exists


@dataclass(frozen=True)
class MarketingData:
    """Reader for the input tables in one directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        location = f"{self.folder}/{name}.parquet"
        if not exists(self.spark, location):
            raise InputError(
                f"the table {name} is missing: there is nothing at {location}"
            )
        return self.spark.read.schema(schema).parquet(location)

    @property
    def log(self) -> DataFrame:
        """The raw touch log, including duplicates."""
        return self._read("web_touch_logs", schemas.TOUCH_LOG)

    @property
    def late_log(self) -> DataFrame:
        """The next incremental batch of the touch log."""
        return self._read("late_touch_logs", schemas.TOUCH_LOG)

    @property
    def orders(self) -> DataFrame:
        """All orders in the CRM export, regardless of status."""
        return self._read("crm_conversions", schemas.CRM_ORDERS)

    @property
    def conversions(self) -> DataFrame:
        """The completed orders."""
        return completed_conversions(self.orders)

    @property
    def order_changes(self) -> DataFrame:
        """Changes to orders since the export."""
        return self._read("crm_changes", schemas.CRM_CHANGES)

    @property
    def spend(self) -> DataFrame:
        """Booked spend, one row per channel."""
        return self._read("ad_spend_summary", schemas.SPEND_SUMMARY)

    @property
    def spend_reports(self) -> DataFrame:
        """Platform spend reports per ad and day, including restatements."""
        return self._read("ad_spend_daily", schemas.SPEND_REPORTS)

    @property
    def ad_days(self) -> DataFrame:
        """The latest spend report for each ad and day."""
        return current_spend(self.spend_reports)

    @property
    def identity_links(self) -> DataFrame:
        """Sign-in events that link two user IDs to the same person."""
        return self._read("identity_links", schemas.IDENTITY_LINKS)

    @property
    def touch_lines(self) -> DataFrame:
        """Raw CSV lines from the touch exports."""
        return self._read("touch_csv_lines", schemas.CSV_LINES)

    @property
    def order_lines(self) -> DataFrame:
        """Raw CSV lines from the CRM exports."""
        return self._read("crm_csv_lines", schemas.CSV_LINES)
