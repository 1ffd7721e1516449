"""DuckDB reference queries for the audience and path reports."""

from touchledger.queries.shared_sql import (
    CONVERSIONS_CTE,
    FUNNEL_STAGE_EXPR,
    JOURNEYS_CTE,
    PATHS_CTE,
    TOUCHES,
)

TOUCHES_BEFORE_CONVERSION = f"""
WITH {PATHS_CTE},
lengths AS (SELECT user_id, converted, count(*) AS path_length FROM paths GROUP BY ALL)
SELECT path_length, count(*) AS users, count(*) FILTER (converted) AS converters,
       avg(converted::INT) AS conversion_rate,
       (SELECT avg(path_length) FROM lengths WHERE converted) AS mean_touches_to_convert
FROM lengths GROUP BY path_length
"""

TIME_TO_CONVERSION = f"""
WITH {PATHS_CTE},
lags AS (
    SELECT channel, (epoch_us(won_at) - epoch_us(touch_timestamp)) / 3600e6 AS lag
    FROM paths WHERE converted AND touch_seq = 1
)
SELECT channel, count(*) AS converters, avg(lag) AS mean_hours,
       quantile_cont(lag, 0.5) AS median_hours, quantile_cont(lag, 0.9) AS p90_hours,
       max(lag) AS max_hours
FROM lags GROUP BY channel
"""

COMMON_CONVERSION_PATHS = f"""
WITH {JOURNEYS_CTE},
steps AS (
    SELECT *, coalesce(channel, '(none)') AS name FROM journeys
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY row_id ORDER BY touch_seq)
), written AS (
    SELECT row_id, user_id, revenue, string_agg(name, ' > ' ORDER BY touch_seq) AS path
    FROM steps GROUP BY ALL
)
SELECT path, count(DISTINCT user_id) AS users, count(*) AS conversions,
       sum(revenue)::DOUBLE AS revenue
FROM written GROUP BY path HAVING users >= 2
"""

FREQUENT_CHANNEL_SEQUENCES = f"""
WITH {PATHS_CTE},
ends_1 AS (
    SELECT user_id, converted, [channel] AS pattern, min(touch_seq) AS ended
    FROM paths WHERE channel IS NOT NULL GROUP BY ALL
), {", ".join(f'''
ends_{length + 1} AS (
    SELECT user_id, e.converted, list_append(e.pattern, channel) AS pattern, min(touch_seq) AS ended
    FROM ends_{length} e JOIN paths USING (user_id)
    WHERE touch_seq > e.ended AND channel IS NOT NULL GROUP BY 1, 2, 3
)''' for length in (1, 2, 3))},
held AS (FROM ends_2 UNION ALL FROM ends_3 UNION ALL FROM ends_4)
SELECT array_to_string(held.pattern, ' > ') AS pattern, len(held.pattern) AS pattern_length,
       count(*) AS users, count(*) FILTER (converted) AS converters,
       avg(converted::INT) AS conversion_rate
FROM held GROUP BY held.pattern
HAVING converters > 0
   AND 100 * converters >= (SELECT count(DISTINCT user_id) FROM paths WHERE converted)
"""

CHANNEL_TRANSITIONS = f"""
WITH {TOUCHES}
SELECT a.channel AS from_channel, b.channel AS to_channel, count(*) AS transitions,
       count(DISTINCT a.user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY a.channel) AS probability,
       avg(epoch_us(b.touch_timestamp) - epoch_us(a.touch_timestamp)) / 1e6 AS mean_gap_seconds
FROM numbered a JOIN numbered b ON a.user_id = b.user_id AND a.touch_seq + 1 = b.touch_seq
WHERE b.touch_timestamp IS NOT NULL GROUP BY a.channel, b.channel
"""

CHANNEL_AUDIENCE_OVERLAP = """
WITH members AS (
    SELECT user_id, channel, count(*) OVER (PARTITION BY channel) AS size
    FROM web_touch_logs WHERE user_id IS NOT NULL GROUP BY user_id, channel
)
SELECT a.channel AS channel_a, b.channel AS channel_b, a.size AS users_a, b.size AS users_b,
       count(*) AS shared_users, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.channel < b.channel GROUP BY 1, 2, 3, 4
"""

FUNNEL_STAGE_PROGRESSION = f"""
WITH {TOUCHES}, {CONVERSIONS_CTE},
staged AS (
    SELECT *, {FUNNEL_STAGE_EXPR} AS stage FROM numbered
    WHERE user_id IS NOT NULL AND touch_timestamp IS NOT NULL
), aware AS (
    SELECT user_id, channel AS entry_channel, touch_timestamp AS aware_at
    FROM staged WHERE stage = 'Awareness'
    QUALIFY touch_seq = min(touch_seq) OVER (PARTITION BY user_id)
), considering AS (
    SELECT user_id, min(touch_timestamp) AS considered_at FROM aware JOIN staged USING (user_id)
    WHERE stage = 'Consideration' AND touch_timestamp > aware_at GROUP BY user_id
), offered AS (
    SELECT user_id, min(touch_timestamp) AS offered_at FROM considering JOIN staged USING (user_id)
    WHERE stage = 'Conversion' AND touch_timestamp > considered_at GROUP BY user_id
), buying AS (
    SELECT user_id, min(conversion_timestamp) AS bought_at
    FROM offered JOIN conversions USING (user_id)
    WHERE conversion_timestamp >= offered_at GROUP BY user_id
)
SELECT entry_channel, count(*) AS aware_users, count(considered_at) AS considering_users,
       count(offered_at) AS offered_users, count(bought_at) AS buying_users
FROM aware LEFT JOIN considering USING (user_id) LEFT JOIN offered USING (user_id)
LEFT JOIN buying USING (user_id) GROUP BY entry_channel
"""

ACQUISITION_COHORT_REVENUE = f"""
WITH {TOUCHES}, {CONVERSIONS_CTE},
members AS (
    SELECT *, date_trunc('month', touch_timestamp)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month, channel) AS cohort_users
    FROM numbered WHERE touch_seq = 1 AND touch_timestamp IS NOT NULL
), months AS (
    SELECT cohort_month, channel,
           date_diff('month', cohort_month, date_trunc('month', conversion_timestamp))
               AS months_since,
           cohort_users, count(DISTINCT user_id) AS buyers, coalesce(sum(revenue), 0) AS amount
    FROM members JOIN conversions USING (user_id)
    WHERE conversion_timestamp >= touch_timestamp GROUP BY ALL
)
SELECT * EXCLUDE amount, amount::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY cohort_month, channel ORDER BY months_since))::DOUBLE
           / cohort_users AS cumulative_revenue_per_user
FROM months
"""
