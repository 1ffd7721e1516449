"""Attribution for analysts who work in SQL, over the tables ``touchpoints`` and ``conversions``."""

from pyspark.sql import DataFrame

from touchledger.sources.warehouse import Warehouse

# Both sides are plain table scans, so adaptive execution splits a very active user's partition.
JOURNEY_VIEW_STATEMENT = """
CREATE OR REPLACE TEMPORARY VIEW user_journeys AS
SELECT touches.*, conversion_id, converted_at, revenue,
       CAST(1BD / total_touches AS DECIMAL(7, 6)) AS linear_weight,
       CAST(touch_seq = 1 AS DECIMAL(7, 6)) AS first_touch_weight,
       CAST(touch_seq = total_touches AND touch_seq > 1 AS DECIMAL(7, 6)) AS last_touch_weight
FROM touchpoints AS touches
JOIN conversions AS orders ON orders.user_id = touches.user_id
WHERE touch_time <= converted_at
"""

# One pass over the view serves all three models.
RANKED_MODELS_STATEMENT = """
WITH channels AS (
    SELECT channel,
           count(DISTINCT conversion_id) AS conversions,
           sum(revenue * first_touch_weight) AS `First Touch`,
           sum(revenue * last_touch_weight) AS `Last Touch`,
           sum(revenue * linear_weight) AS `Linear`
    FROM user_journeys
    GROUP BY channel
), credits AS (
    SELECT model, channel, conversions,
           round(credit, 2) AS attributed_revenue,
           CAST(credit AS DECIMAL(27, 8)) AS credit,
           CAST(sum(credit) OVER (PARTITION BY model) AS DECIMAL(27, 8)) AS model_total
    FROM channels
    UNPIVOT INCLUDE NULLS (credit FOR model IN (`First Touch`, `Last Touch`, `Linear`))
)
SELECT model,
       row_number() OVER (
           PARTITION BY model ORDER BY attributed_revenue DESC NULLS LAST, channel NULLS LAST
       ) AS revenue_rank,
       channel, attributed_revenue, conversions,
       100 * round(try_divide(credit, model_total), 4) AS pct_credit
FROM credits
ORDER BY model, revenue_rank
"""


def query_ranked_models(warehouse: Warehouse) -> DataFrame:
    """Define the journey view, and ask it for the three models, best channel first."""
    warehouse.sql(JOURNEY_VIEW_STATEMENT)
    return warehouse.sql(RANKED_MODELS_STATEMENT)
