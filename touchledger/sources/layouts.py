"""Layouts of the raw CSV exports, mapping source headers to typed columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchledger import schemas


@dataclass(frozen=True)
class ExportLayout:
    """Layout of one export type. ``renamed`` maps column names to CSV headers where they differ."""

    name: str
    schema: StructType
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def headers(self) -> dict[str, str]:
        """Mapping from each canonical column name to its CSV header."""
        return {name: self.renamed.get(name, name) for name in self.schema.names}

    def to_clean_names(self, raw_df: DataFrame) -> DataFrame:
        """Rename export headers to canonical column names. Other columns pass through."""
        return raw_df.withColumnsRenamed(
            {header: name for name, header in self.renamed.items()}
        )


# Headers as exported by the web analytics tool and the CRM.
TOUCH_EXPORT = ExportLayout(
    "web_touch_logs",
    schemas.TOUCH_LOG,
    {
        "user_id": "User ID",
        "touch_timestamp": "Timestamp",
        "channel": "Channel",
        "campaign": "Campaign",
    },
)
CRM_EXPORT = ExportLayout("crm_conversions", schemas.CRM_ORDERS, {"user_id": "User ID"})
SPEND_EXPORT = ExportLayout("ad_spend_summary", schemas.SPEND_SUMMARY)
EXPORTS = (TOUCH_EXPORT, CRM_EXPORT, SPEND_EXPORT)
