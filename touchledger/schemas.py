"""Explicit schemas for all input and output datasets. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Name prefix for export columns that are not in the declared schema.
EXTRA_PREFIX = "extra_"

_ID_COLUMNS = ("log_id", "user_id", "conversion_id")
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP_NTZ = TimestampNTZType()
_DATE = DateType()
_MONEY = DecimalType(18, 2)
_MONEY_TOTAL = DecimalType(28, 2)
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()


def _build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


def with_id_type(schema: StructType, id_type: DataType) -> StructType:
    """Return the schema with its touch, user and order ID columns changed to ``id_type``."""
    return _build_schema(
        **{f.name: id_type if f.name in _ID_COLUMNS else f.dataType for f in schema}
    )


def extra_columns(schema: StructType) -> list[str]:
    """Return the names of the pass-through columns."""
    return [name for name in schema.names if name.startswith(EXTRA_PREFIX)]


# Input schemas. Timestamps are in local wall-clock time.
TOUCH_LOG = _build_schema(
    log_id=_LONG,
    user_id=_LONG,
    touch_timestamp=_TIMESTAMP_NTZ,
    channel=_STRING,
    campaign=_STRING,
)
CRM_ORDERS = _build_schema(
    conversion_id=_LONG,
    user_id=_LONG,
    conversion_timestamp=_TIMESTAMP_NTZ,
    revenue=_MONEY,
    status=_STRING,
)
CRM_CHANGES = _build_schema(
    CRM_ORDERS, change_id=_LONG, changed_at=_TIMESTAMP_NTZ, is_deleted=_BOOLEAN
)
SPEND_SUMMARY = _build_schema(
    channel=_STRING, total_spend=_MONEY, impressions=_LONG, clicks=_LONG
)
SPEND_REPORTS = _build_schema(
    report_id=_LONG,
    ad_id=_LONG,
    spend_date=_DATE,
    channel=_STRING,
    campaign=_STRING,
    spend=_MONEY,
    impressions=_LONG,
    clicks=_LONG,
)
IDENTITY_LINKS = _build_schema(
    link_id=_LONG, user_id=_LONG, linked_user_id=_LONG, linked_at=_TIMESTAMP_NTZ
)
CSV_LINES = _build_schema(file_id=_LONG, line_no=_LONG, line_text=_STRING)

# Batch job output schemas. touch_time and converted_at are in UTC.
TOUCHPOINTS = _build_schema(
    log_id=_LONG,
    user_id=_LONG,
    touch_time=_TIMESTAMP_NTZ,
    channel=_STRING,
    campaign=_STRING,
    touch_seq=_LONG,
    total_touches=_LONG,
    touch_position=_STRING,
)
CONVERSIONS = _build_schema(
    conversion_id=_LONG,
    user_id=_LONG,
    converted_at=_TIMESTAMP_NTZ,
    revenue=_MONEY,
    status=_STRING,
    converted=_LONG,
    date=_DATE,
)
AD_SPEND = _build_schema(SPEND_SUMMARY, cpc=_DOUBLE, ctr=_DOUBLE)
ATTRIBUTION_MODELS = _build_schema(
    channel=_STRING,
    attributed_revenue=_MONEY_TOTAL,
    conversions=_LONG,
    pct_credit=_DOUBLE,
    model=_STRING,
)
KPI_MASTER = _build_schema(
    SPEND_SUMMARY,
    cpc=_DOUBLE,
    ctr_pct=_DOUBLE,
    linear_attributed_revenue=_MONEY_TOTAL,
    attributed_conversions=_LONG,
    roas=_DOUBLE,
    cac=_DOUBLE,
    conv_rate=_DOUBLE,
)
DIM_CHANNEL = _build_schema(
    channel_key=_LONG, channel=_STRING, channel_type=_STRING, channel_group=_STRING
)
DIM_CAMPAIGN = _build_schema(
    campaign_key=_LONG, channel=_STRING, campaign=_STRING, funnel_stage=_STRING
)
DIM_DATE = _build_schema(
    date_key=_LONG,
    date_value=_DATE,
    day_of_week=_STRING,
    week_number=_LONG,
    month=_STRING,
    is_weekend=_BOOLEAN,
)
FACT_ATTRIBUTION = _build_schema(
    log_id=_LONG,
    user_id=_LONG,
    channel=_STRING,
    campaign=_STRING,
    date_value=_DATE,
    touch_seq=_LONG,
    total_touches=_LONG,
    touch_position=_STRING,
    conversion_id=_LONG,
    revenue=_MONEY,
    linear_revenue=_MONEY,
    first_touch_revenue=_MONEY,
    last_touch_revenue=_MONEY,
)

# Tables updated incrementally by merges and streaming jobs.
SEQUENCED_TOUCHES = _build_schema(TOUCH_LOG, touch_seq=_LONG)
NUMBERED_TOUCHES = _build_schema(
    SEQUENCED_TOUCHES, total_touches=_LONG, touch_position=_STRING
)
CURRENT_ORDERS = _build_schema(
    CRM_ORDERS, last_change_id=_LONG, changed_at=_TIMESTAMP_NTZ, is_deleted=_BOOLEAN
)
CURRENT_SPEND = _build_schema(SPEND_REPORTS, first_report_id=_LONG)
STREAMED_TOUCHES = _build_schema(
    user_id=_LONG,
    touch_timestamp=_TIMESTAMP_NTZ,
    channel=_STRING,
    log_id=_LONG,
    campaign=_STRING,
    touch_time=_TIMESTAMP_NTZ,
    date_value=_DATE,
)
HOURLY_TRAFFIC = _build_schema(
    hour_start=_TIMESTAMP_NTZ,
    channel=_STRING,
    log_rows=_LONG,
    untagged_rows=_LONG,
    anonymous_rows=_LONG,
)
DAILY_CONVERSIONS = _build_schema(
    date=_DATE, conversions=_LONG, revenue=_MONEY_TOTAL, avg_order_value=_DOUBLE
)
JOURNEY_EVENTS = _build_schema(
    user_id=_LONG,
    time=_TIMESTAMP_NTZ,
    is_conversion=_BOOLEAN,
    channel=_STRING,
    conversion_id=_LONG,
)
JOURNEY_PAIRS = _build_schema(
    conversion_id=_LONG,
    user_id=_LONG,
    conversion_timestamp=_TIMESTAMP_NTZ,
    touch_timestamp=_TIMESTAMP_NTZ,
    channel=_STRING,
    lag_seconds=_DOUBLE,
)
_TOUCH_STRUCT = _build_schema(time=_TIMESTAMP_NTZ, log_id=_LONG, channel=_STRING)
USER_STATE = _build_schema(
    user_id=_LONG,
    channel=_STRING,
    touches=_LONG,
    first=_TOUCH_STRUCT,
    latest=_TOUCH_STRUCT,
)
SESSIONS = _build_schema(
    user_id=_LONG,
    session_start=_TIMESTAMP_NTZ,
    session_end=_TIMESTAMP_NTZ,
    touches=_LONG,
    landing_channel=_STRING,
    landing_log_id=_LONG,
)
CHANNEL_ROAS = _build_schema(
    channel=_STRING,
    total_spend=_MONEY,
    attributed_conversions=_DOUBLE,
    attributed_revenue=_DOUBLE,
    roas=_DOUBLE,
)
STATUS_TOTALS = _build_schema(
    date=_DATE, status=_STRING, order_count=_LONG, revenue=_MONEY_TOTAL
)
