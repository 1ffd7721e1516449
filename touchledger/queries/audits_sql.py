"""DuckDB reference queries for the audits."""

from touchledger.queries.shared_sql import (
    DIM_CHANNEL_CTE,
    CONVERSIONS_CTE,
    PAIRS_CTE,
    TOUCHES,
)

REVENUE_LEAKAGE = f"""
WITH {PAIRS_CTE},
depths AS (
    SELECT row_id, count(*) AS m, max(total_touches) AS n,
           sum(linear_weight)::DECIMAL(8, 6) AS weight
    FROM pairs GROUP BY row_id
), parts AS (
    SELECT unnest(['First Touch', 'Last Touch', 'Linear']) AS model, r,
           if(m IS NULL, r, 0) AS alone,
           unnest([if(m > 0, r, 0), if(m = n AND n > 1, r, 0), r * weight]) AS kept,
           unnest([0, if(m < n, r, 0), (r * (n - m) / n)::DECIMAL(34, 10)]) AS diluted,
           unnest([0, if(m = n AND n = 1, r, 0), 0]) AS lone
    FROM (SELECT row_id, coalesce(revenue, 0)::DECIMAL(24, 2) AS r FROM conversions
          UNION ALL SELECT NULL, 0)
    LEFT JOIN depths USING (row_id)
), sums AS (SELECT model, coalesce(sum(COLUMNS(* EXCLUDE model)), 0) FROM parts GROUP BY model)
SELECT model, r::DOUBLE AS completed_revenue, round(kept, 2)::DOUBLE AS credited,
       alone::DOUBLE AS no_journey, round(round(diluted, 7), 2)::DOUBLE AS lost_to_later_touches,
       lone::DOUBLE AS lost_to_lone_touch,
       round(round(r - kept - alone - diluted - lone, 7), 2)::DOUBLE AS lost_to_rounding
FROM sums
"""

UNATTRIBUTED_CONVERSIONS = f"""
WITH {PAIRS_CTE}
SELECT conversion_id, user_id, conversion_timestamp, revenue::DOUBLE AS revenue,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN conversion_timestamp IS NULL THEN 'no_time'
            WHEN user_id IN (SELECT user_id FROM touches) THEN 'no_earlier_touch'
            ELSE 'never_touched' END AS reason
FROM conversions ANTI JOIN pairs USING (row_id)
"""

CHANNEL_COVERAGE = f"""
WITH {PAIRS_CTE}, {DIM_CHANNEL_CTE},
known AS (
    SELECT channel FROM touches UNION SELECT channel FROM ad_spend_summary
    UNION SELECT channel FROM channels
)
SELECT k.channel,
       EXISTS (FROM ad_spend_summary s WHERE s.channel = k.channel) AS has_spend_row,
       EXISTS (FROM channels d WHERE d.channel = k.channel) AS in_dimension,
       (SELECT count(*) FROM touches t WHERE t.channel IS NOT DISTINCT FROM k.channel) AS touches,
       count(row_id) AS fact_rows,
       round(coalesce(sum(revenue * linear_weight), 0), 2)::DOUBLE AS linear_revenue
FROM known k LEFT JOIN pairs p ON p.channel IS NOT DISTINCT FROM k.channel GROUP BY k.channel
"""

HYPERACTIVE_USERS = f"""
WITH {TOUCHES}, {CONVERSIONS_CTE},
hours AS (
    SELECT *, count(touch_timestamp) OVER (
        PARTITION BY user_id ORDER BY epoch_us(touch_timestamp)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM touches WHERE user_id IS NOT NULL
), flagged AS (
    SELECT user_id, count(*) AS touches, max(in_hour) AS peak_hour_touches,
           count(DISTINCT touch_timestamp::DATE) AS active_days
    FROM hours GROUP BY user_id HAVING count(*) >= 200 OR max(in_hour) >= 20
)
SELECT flagged.*, count(row_id) AS conversions, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM flagged LEFT JOIN conversions USING (user_id) GROUP BY ALL
"""
