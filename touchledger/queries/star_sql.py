"""DuckDB SQL for the star schema and its rollups."""

from touchledger.queries.shared_sql import (
    DIM_CHANNEL_CTE,
    FUNNEL_STAGE_EXPR,
    PAIRS_CTE,
    TOUCHES,
    to_utc_sql,
)

TOUCH_DATE_EXPR = f"{to_utc_sql('touch_timestamp')}::DATE"
FACT_REVENUE_COLUMNS = ", ".join(
    f"round(revenue * {model}_weight, 2)::DOUBLE AS {model}_revenue"
    for model in ("linear", "first_touch", "last_touch")
)

FACT_ATTRIBUTION = f"""
WITH {PAIRS_CTE}
SELECT log_id, user_id, channel, campaign, {TOUCH_DATE_EXPR} AS date_value, touch_seq, total_touches,
       touch_position, conversion_id, revenue::DOUBLE AS revenue, {FACT_REVENUE_COLUMNS}
FROM pairs
"""

DIM_CHANNEL_TOUCHES = f"""
WITH {TOUCHES}, {DIM_CHANNEL_CTE}
SELECT channels.*, count(log_id) AS touches
FROM channels LEFT JOIN touches USING (channel) GROUP BY ALL
"""

DIM_CAMPAIGN = f"""
WITH {TOUCHES}
SELECT row_number() OVER (ORDER BY channel NULLS FIRST, campaign) AS campaign_key,
       channel, campaign, {FUNNEL_STAGE_EXPR} AS funnel_stage
FROM touches GROUP BY channel, campaign
"""

DIM_DATE = f"""
SELECT row_number() OVER (ORDER BY date_value) AS date_key, date_value,
       dayname(date_value) AS day_of_week, weekofyear(date_value) AS week_number,
       monthname(date_value) AS month, isodow(date_value) > 5 AS is_weekend
FROM (SELECT DISTINCT {TOUCH_DATE_EXPR} AS date_value FROM web_touch_logs)
WHERE date_value IS NOT NULL
"""

STAR_JOIN = f"""
WITH {DIM_CHANNEL_CTE}
SELECT log_id, conversion_id, channel, campaign, date_value, linear_revenue, channel_type,
       channel_group, {FUNNEL_STAGE_EXPR} AS funnel_stage, weekofyear(date_value) AS week_number,
       isodow(date_value) > 5 AS is_weekend
FROM ({FACT_ATTRIBUTION}) LEFT JOIN channels USING (channel)
"""

REVENUE_CUBE = f"""
WITH {PAIRS_CTE},
fact AS (
    SELECT *, {FUNNEL_STAGE_EXPR} AS funnel_stage, date_trunc('month', {TOUCH_DATE_EXPR})::DATE AS month_start
    FROM pairs
)
SELECT grouping(channel, funnel_stage, month_start) AS rolled_up,
       channel, funnel_stage, month_start,
       coalesce(sum(round(revenue * linear_weight, 2)), 0)::DOUBLE AS linear_revenue,
       count(DISTINCT conversion_id) AS conversions
FROM fact GROUP BY CUBE (channel, funnel_stage, month_start) HAVING count(*) > 0
"""

DAILY_CHANNEL_REVENUE_TREND = f"""
WITH {PAIRS_CTE},
daily AS (
    SELECT channel, conversion_timestamp::DATE AS day, sum(revenue * linear_weight) AS credit
    FROM pairs GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM daily
)
SELECT channel, date,
       round(coalesce(sum(credit) FILTER (date = day), 0), 2)::DOUBLE AS linear_revenue,
       round(coalesce(sum(credit) FILTER (date - day BETWEEN 0 AND 6), 0), 2)::DOUBLE
           AS last_7_days,
       round(coalesce(sum(credit) FILTER (date - day BETWEEN 7 AND 13), 0), 2)::DOUBLE
           AS previous_7_days
FROM daily, calendar GROUP BY channel, date
"""

TOP_CAMPAIGNS_PER_CHANNEL = f"""
WITH {PAIRS_CTE},
monthly AS (
    SELECT date_trunc('month', conversion_timestamp)::DATE AS month_start, channel, campaign,
           round(coalesce(sum(revenue * linear_weight), 0), 2) AS credit,
           count(DISTINCT conversion_id) AS reached
    FROM pairs GROUP BY ALL
)
SELECT month_start, channel,
       row_number() OVER (PARTITION BY month_start, channel ORDER BY credit DESC, campaign)
           AS revenue_rank,
       campaign, credit::DOUBLE AS linear_revenue, reached AS conversions
FROM monthly QUALIFY revenue_rank <= 10
"""
