"""DuckDB reference queries for the journey and full-history attribution reports."""

from touchledger.queries.shared_sql import (
    ALL_TOUCH_LOGS_SUBQUERY,
    CURRENT_ORDERS_CTE,
    MODEL_CREDIT_SELECT,
    PAIRS_CTE,
    build_pairs_cte,
    to_utc_sql,
)

_WEIGHTED_REVENUE_COLUMNS = """
revenue::DOUBLE AS revenue, linear_weight::DOUBLE AS linear_weight,
first_touch_weight::DOUBLE AS first_touch_weight, last_touch_weight::DOUBLE AS last_touch_weight"""

USER_JOURNEYS = f"""
WITH {PAIRS_CTE}
SELECT log_id, user_id, {to_utc_sql("touch_timestamp")} AS touch_time, channel, campaign, touch_seq,
       total_touches, touch_position, conversion_id, {to_utc_sql("conversion_timestamp")} AS converted_at,
       {_WEIGHTED_REVENUE_COLUMNS}
FROM pairs
"""

JOURNEY_PREVIEW = f"""
SELECT * EXCLUDE (log_id, touch_time, conversion_id, converted_at)
FROM ({USER_JOURNEYS})
ORDER BY user_id, conversion_id, touch_seq, revenue LIMIT 8
"""

ATTRIBUTION_MODELS = f"WITH {PAIRS_CTE} {MODEL_CREDIT_SELECT}"

RANKED_ATTRIBUTION_MODELS = f"""
SELECT model,
       row_number() OVER (PARTITION BY model ORDER BY attributed_revenue DESC, channel)
           AS revenue_rank,
       * EXCLUDE (model)
FROM ({ATTRIBUTION_MODELS})
"""

MODEL_COMPARISON = f"""
SELECT channel,
       coalesce(max(pct_credit) FILTER (model = 'First Touch'), 0) AS first_touch_pct,
       coalesce(max(pct_credit) FILTER (model = 'Last Touch'), 0) AS last_touch_pct,
       coalesce(max(pct_credit) FILTER (model = 'Linear'), 0) AS linear_pct,
       floor(1000 / count(*) OVER () + 0.5) / 10 AS equal_share_pct
FROM ({ATTRIBUTION_MODELS}) GROUP BY channel
"""


def _build_restatement_sql(restated_pairs_cte: str) -> str:
    return f"""
WITH runs AS (
    (WITH {PAIRS_CTE}
     SELECT model, conversion_timestamp, channel, credit, false AS is_after FROM model_pairs)
    UNION ALL
    (WITH {restated_pairs_cte}
     SELECT model, conversion_timestamp, channel, credit, true FROM model_pairs)
), months AS (
    SELECT model, date_trunc('month', conversion_timestamp)::DATE AS month_start, channel,
           round(coalesce(sum(credit) FILTER (NOT is_after), 0), 2) AS earlier,
           round(coalesce(sum(credit) FILTER (is_after), 0), 2) AS later
    FROM runs GROUP BY ALL
)
SELECT model, month_start, channel, earlier::DOUBLE AS revenue_before,
       later::DOUBLE AS revenue_after, (later - earlier)::DOUBLE AS revenue_change
FROM months
"""


ATTRIBUTION_RESTATEMENT = _build_restatement_sql(
    build_pairs_cte(ALL_TOUCH_LOGS_SUBQUERY, "crm_conversions")
)

ORDER_CHANGE_RESTATEMENT = _build_restatement_sql(
    f"{CURRENT_ORDERS_CTE}, {build_pairs_cte('web_touch_logs', 'current_orders')}"
)
