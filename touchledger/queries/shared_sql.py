"""Common table expressions (CTEs) and helpers shared by the DuckDB report queries."""


def rounded_ratio_sql(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL that divides exactly and rounds half away from zero to ``scale`` decimal places.

    The expression is null when the divisor is zero.
    """
    numerator, denominator = (
        f"(({x})::DECIMAL(28, 8) * 100000000)::HUGEINT" for x in (dividend, divisor)
    )
    scaled_quotient = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"(sign({numerator}) * sign({denominator}) * ({scaled_quotient}))::DOUBLE / {10**scale}"


def to_utc_sql(local_timestamp: str) -> str:
    """Build SQL that converts a Kolkata timestamp to UTC, assuming the current +05:30 offset."""
    return f"({local_timestamp} - INTERVAL 330 MINUTE)"


def build_touches_cte(log_table: str, tie_break: str = "campaign") -> str:
    """Build CTEs that deduplicate a log (``touches``) and sequence it per user (``numbered``)."""
    return f"""
touches AS (
    SELECT log_id, user_id, touch_timestamp, channel,
           coalesce(nullif(campaign, ''), 'unknown') AS campaign
    FROM {log_table}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, touch_timestamp, channel ORDER BY log_id NULLS LAST, {tie_break}) = 1
), counted AS (
    SELECT *,
           if(user_id IS NULL, NULL, row_number() OVER (
               PARTITION BY user_id ORDER BY touch_timestamp, log_id, channel)) AS touch_seq,
           if(user_id IS NULL, NULL, count(*) OVER (PARTITION BY user_id)) AS total_touches
    FROM touches
), numbered AS (
    SELECT *, CASE touch_seq WHEN 1 THEN 'first' WHEN total_touches THEN 'last' ELSE 'middle' END
              AS touch_position
    FROM counted
)"""


def build_conversions_cte(orders_table: str) -> str:
    """Build the ``conversions`` CTE of completed orders; ``row_id`` distinguishes duplicates."""
    return f"""
conversions AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, conversion_id, user_id, conversion_timestamp, revenue
    FROM {orders_table} WHERE status = 'Completed'
)"""


def build_pairs_cte(log_table: str, orders_table: str) -> str:
    """Build the ``pairs`` CTE, joining each touch to the user's conversions at or after it.

    Attribution weights are based on the user's full touch history.
    """
    return f"""{build_touches_cte(log_table)}, {build_conversions_cte(orders_table)},
pairs AS (
    SELECT t.*, row_id, conversion_id, conversion_timestamp, revenue::DECIMAL(24, 2) AS revenue,
           ({rounded_ratio_sql("1", "total_touches", 6)})::DECIMAL(7, 6) AS linear_weight,
           (touch_position = 'first')::INT AS first_touch_weight,
           (touch_position = 'last')::INT AS last_touch_weight
    FROM numbered t JOIN conversions c USING (user_id)
    WHERE touch_timestamp <= conversion_timestamp
), model_pairs AS (
    SELECT *, unnest(['First Touch', 'Last Touch', 'Linear']) AS model,
           revenue * unnest([first_touch_weight, last_touch_weight, linear_weight]::DECIMAL(7, 6)[])
               AS credit
    FROM pairs
)"""


TOUCHES = build_touches_cte("web_touch_logs")
CONVERSIONS_CTE = build_conversions_cte("crm_conversions")
PAIRS_CTE = build_pairs_cte("web_touch_logs", "crm_conversions")
ALL_TOUCH_LOGS_SUBQUERY = """(
    SELECT *, 0 AS delivery FROM web_touch_logs UNION ALL SELECT *, 1 FROM late_touch_logs
)"""

JOURNEYS_CTE = f"""{PAIRS_CTE},
journeys AS (
    SELECT * REPLACE (coalesce(revenue, 0) AS revenue),
           count(*) OVER (PARTITION BY row_id) AS length
    FROM pairs
)"""

PATHS_CTE = f"""{TOUCHES}, {CONVERSIONS_CTE},
won AS (SELECT user_id, min(conversion_timestamp) AS won_at FROM conversions GROUP BY user_id),
paths AS (
    SELECT t.*, won_at, won_at IS NOT NULL AS converted
    FROM numbered t LEFT JOIN won USING (user_id)
    WHERE user_id IS NOT NULL AND touch_timestamp <= coalesce(won_at, touch_timestamp)
)"""

DAILY_AD_SPEND_CTE = """
ad_days AS (
    SELECT *, min(report_id) OVER (PARTITION BY ad_id, spend_date) <> report_id AS restated
    FROM ad_spend_daily
    QUALIFY row_number() OVER (PARTITION BY ad_id, spend_date ORDER BY report_id DESC) = 1
)"""

CURRENT_ORDERS_CTE = """
latest_changes AS (
    SELECT * FROM crm_changes
    QUALIFY row_number() OVER (
        PARTITION BY conversion_id ORDER BY changed_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT conversion_id, user_id, conversion_timestamp, revenue, status,
           NULL::BIGINT AS last_change_id
    FROM crm_conversions ANTI JOIN latest_changes USING (conversion_id)
    UNION ALL
    SELECT conversion_id, user_id, conversion_timestamp, revenue, status, change_id
    FROM latest_changes WHERE NOT is_deleted
)"""

DIM_CHANNEL_CTE = """
channels (channel_key, channel, channel_type, channel_group) AS (
    VALUES (1::BIGINT, 'Email', 'Owned', 'CRM'),
           (2, 'Search Ads', 'Paid', 'Performance'),
           (3, 'Social Media', 'Paid', 'Awareness'),
           (4, 'Display Ads', 'Paid', 'Awareness'),
           (5, 'Referral', 'Earned', 'Referral'),
           (6, 'Direct Traffic', 'Organic', 'Organic')
)"""

FUNNEL_STAGE_EXPR = """
CASE WHEN campaign IN ('Brand Awareness', 'New Product Launch') THEN 'Awareness'
     WHEN campaign = 'Winter Sale' THEN 'Consideration'
     WHEN campaign IN ('Discount Offer', 'Retargeting') THEN 'Conversion'
     WHEN campaign = 'Organic_Direct' THEN 'Organic'
     ELSE 'Unknown' END"""

MODEL_CREDIT_SELECT = f"""
SELECT channel, round(credit, 2)::DOUBLE AS attributed_revenue, conversions,
       {rounded_ratio_sql("100 * credit", "sum(credit) OVER (PARTITION BY model)", 2)} AS pct_credit,
       model
FROM (
    SELECT model, channel, sum(credit) AS credit, count(DISTINCT conversion_id) AS conversions
    FROM model_pairs GROUP BY ALL
)"""
