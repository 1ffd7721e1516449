"""DuckDB SQL for the journey-level attribution reports, using explicit touch-conversion pairs."""

from touchledger.queries.shared_sql import CONVERSIONS_CTE, JOURNEYS_CTE, TOUCHES

_MODEL_REVENUE_AGGREGATES = """
sum(if(place = 1, revenue, 0))::DOUBLE AS first_touch_revenue,
sum(if(place = length, revenue, 0))::DOUBLE AS last_touch_revenue,
sum(revenue::DOUBLE / length) AS linear_revenue"""

_WEIGHTED_CREDIT_AGGREGATES = """
sum(share) AS attributed_conversions, sum(share * revenue::DOUBLE) AS attributed_revenue"""

CONVERSION_SCOPED_ATTRIBUTION = f"""
WITH {JOURNEYS_CTE},
credits AS (
    SELECT channel, {_MODEL_REVENUE_AGGREGATES} FROM (SELECT *, touch_seq AS place FROM journeys) GROUP BY ALL
), stacked AS (
    SELECT unnest(['First Touch', 'Last Touch', 'Linear']) AS model, channel,
           unnest([first_touch_revenue, last_touch_revenue, linear_revenue]) AS attributed_revenue
    FROM credits
)
SELECT *, 100 * attributed_revenue
          / (SELECT nullif(sum(revenue), 0)::DOUBLE FROM journeys WHERE touch_seq = 1) AS pct_credit
FROM stacked
"""

LOOKBACK_WINDOW_ATTRIBUTION = f"""
WITH {JOURNEYS_CTE},
windowed AS (
    SELECT lookback_days, channel, row_id, revenue,
           row_number() OVER (PARTITION BY row_id, lookback_days ORDER BY touch_seq) AS place,
           count(*) OVER (PARTITION BY row_id, lookback_days) AS length
    FROM (SELECT *, unnest([1, 7, 30, 90])::BIGINT AS lookback_days FROM journeys)
    WHERE touch_timestamp >= conversion_timestamp - to_days(lookback_days::INT)
)
SELECT lookback_days, channel, count(DISTINCT row_id) AS conversions, {_MODEL_REVENUE_AGGREGATES}
FROM windowed GROUP BY ALL
"""

REPEAT_PURCHASE_ATTRIBUTION = f"""
WITH {JOURNEYS_CTE},
previous AS (
    SELECT c.row_id, max(p.conversion_timestamp) AS bought_at
    FROM conversions c JOIN conversions p USING (user_id)
    WHERE p.conversion_timestamp < c.conversion_timestamp GROUP BY ALL
), shares AS (
    SELECT if(bought_at IS NULL, 'new', 'repeat') AS purchase_type, channel, revenue,
           1 / count(*) OVER (PARTITION BY row_id) AS share
    FROM journeys LEFT JOIN previous USING (row_id)
    WHERE bought_at IS NULL OR touch_timestamp > bought_at
)
SELECT purchase_type, channel, {_WEIGHTED_CREDIT_AGGREGATES} FROM shares GROUP BY ALL
"""

TIME_DECAY_ATTRIBUTION = f"""
WITH {JOURNEYS_CTE},
weighted AS (
    SELECT *, pow(0.5, (max(epoch_us(touch_timestamp)) OVER (PARTITION BY row_id)
                        - epoch_us(touch_timestamp)) / (7 * 86400e6)) AS weight
    FROM journeys
), shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY row_id) AS share FROM weighted)
SELECT channel, campaign, {_WEIGHTED_CREDIT_AGGREGATES} FROM shares GROUP BY ALL
"""

POSITION_BASED_ATTRIBUTION = f"""
WITH {JOURNEYS_CTE},
shares AS (
    SELECT *, CASE WHEN length <= 2 THEN 1 / length
                   WHEN touch_seq IN (1, length) THEN 0.4
                   ELSE 0.2e0 / (length - 2) END AS share
    FROM journeys
)
SELECT channel, campaign, {_WEIGHTED_CREDIT_AGGREGATES} FROM shares GROUP BY ALL
"""

LAST_NON_DIRECT_TOUCH = f"""
WITH {JOURNEYS_CTE},
chosen AS (
    SELECT row_id, log_id, channel, campaign, touch_timestamp FROM journeys
    QUALIFY row_number() OVER (
        PARTITION BY row_id
        ORDER BY coalesce(channel <> 'Direct Traffic', false) DESC, touch_seq DESC) = 1
)
SELECT conversion_id, user_id, revenue::DOUBLE AS revenue, log_id, channel, campaign,
       (epoch_us(conversion_timestamp) - epoch_us(touch_timestamp)) / 1e6 AS lag_seconds
FROM conversions LEFT JOIN chosen USING (row_id)
"""

ASSISTED_CONVERSIONS = f"""
WITH {JOURNEYS_CTE},
roles AS (SELECT DISTINCT row_id, revenue, channel, touch_seq = length AS closes FROM journeys)
SELECT channel,
       count(*) FILTER (closes) AS closed_conversions,
       sum(if(closes, revenue, 0))::DOUBLE AS closed_revenue,
       count(*) FILTER (NOT closes) AS assisted_conversions,
       sum(if(closes, 0, revenue))::DOUBLE AS assisted_revenue,
       assisted_conversions / nullif(closed_conversions, 0) AS assist_ratio
FROM roles GROUP BY channel
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE edges AS (
    SELECT user_id AS a, linked_user_id AS b FROM identity_links
    UNION SELECT linked_user_id, user_id FROM identity_links
), reached (user_id, origin) AS (
    SELECT a, a FROM edges WHERE a IS NOT NULL GROUP BY a HAVING a <= coalesce(min(b), a)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = user_id WHERE b > origin
)
SELECT user_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS person_size
FROM reached GROUP BY user_id
"""

CROSS_DEVICE_ATTRIBUTION = f"""
WITH {TOUCHES}, {CONVERSIONS_CTE},
owners AS (
    SELECT user_id, unnest(['user', 'person']) AS scope,
           unnest([user_id, coalesce(person_id, user_id)]) AS owner
    FROM (SELECT user_id FROM touches UNION SELECT user_id FROM conversions)
    LEFT JOIN ({IDENTITY_CLUSTERS}) USING (user_id)
), histories AS MATERIALIZED (
    SELECT scope, owner, channel, touch_timestamp,
           row_number() OVER (PARTITION BY scope, owner ORDER BY touch_timestamp, log_id) AS place,
           count(*) OVER (PARTITION BY scope, owner ORDER BY touch_timestamp) AS reached
    FROM touches JOIN owners USING (user_id) WHERE touch_timestamp IS NOT NULL
), purchases AS MATERIALIZED (
    SELECT c.scope, c.owner, reached AS length, sum(coalesce(revenue, 0)) AS revenue
    FROM (SELECT * FROM conversions JOIN owners USING (user_id)) c
    ASOF JOIN histories h
      ON c.scope = h.scope AND c.owner = h.owner AND conversion_timestamp >= touch_timestamp
    GROUP BY ALL
), journeys AS (
    FROM histories JOIN purchases USING (scope, owner) WHERE place <= length
)
SELECT scope, channel, {_MODEL_REVENUE_AGGREGATES} FROM journeys GROUP BY ALL
"""
