"""DuckDB reference queries for the merged tables, each fully recomputed from all batches."""

from touchledger.queries.shared_sql import (
    ALL_TOUCH_LOGS_SUBQUERY,
    CURRENT_ORDERS_CTE,
    FUNNEL_STAGE_EXPR,
    TOUCHES,
    build_pairs_cte,
    build_touches_cte,
)
from touchledger.queries.star_sql import FACT_REVENUE_COLUMNS, TOUCH_DATE_EXPR

MERGED_TOUCHES = f"WITH {build_touches_cte(ALL_TOUCH_LOGS_SUBQUERY, 'delivery')} SELECT * FROM numbered"

CHANGED_ORDERS = f"""
WITH {CURRENT_ORDERS_CTE} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM current_orders
"""

REFRESHED_FACT = f"""
WITH {CURRENT_ORDERS_CTE}, {build_pairs_cte(ALL_TOUCH_LOGS_SUBQUERY, "current_orders")}
SELECT log_id, user_id, channel, {TOUCH_DATE_EXPR} AS date_value, conversion_id, {FACT_REVENUE_COLUMNS}
FROM pairs
"""

EXTENDED_DIM_CAMPAIGN = f"""
WITH seen AS (
    (WITH {TOUCHES} SELECT channel, campaign, false AS is_late FROM touches)
    UNION ALL
    (WITH {build_touches_cte("late_touch_logs")} SELECT channel, campaign, true FROM touches)
)
SELECT row_number() OVER (ORDER BY bool_and(is_late), channel NULLS FIRST, campaign)
           AS campaign_key,
       channel, campaign, {FUNNEL_STAGE_EXPR} AS funnel_stage, bool_and(is_late) AS is_new
FROM seen GROUP BY channel, campaign
"""
