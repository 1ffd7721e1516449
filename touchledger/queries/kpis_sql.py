"""DuckDB SQL for the spend and return KPI reports."""

from touchledger.queries.shared_sql import (
    DAILY_AD_SPEND_CTE,
    CONVERSIONS_CTE,
    PAIRS_CTE,
    PATHS_CTE,
    TOUCHES,
    rounded_ratio_sql,
)

SPEND_RATES = f"""
SELECT channel, total_spend::DOUBLE AS total_spend, impressions, clicks, cpc,
       {rounded_ratio_sql("100 * clicks", "impressions", 4)} AS ctr, impressions / 2000 AS bubble_size,
       row_number() OVER (ORDER BY total_spend DESC, channel) AS spend_rank,
       row_number() OVER (ORDER BY cpc, channel) AS cpc_rank
FROM (SELECT *, {rounded_ratio_sql("total_spend", "clicks", 4)} AS cpc FROM ad_spend_summary)
"""

_CHANNEL_KPIS_CTE = f"""{PAIRS_CTE},
earned AS (
    SELECT channel, round(sum(credit), 2) AS earnings, count(DISTINCT conversion_id) AS reached
    FROM model_pairs WHERE model = 'Linear' GROUP BY ALL
), kpis AS (
    SELECT *, {rounded_ratio_sql("earnings", "total_spend", 3)} AS roas,
           {rounded_ratio_sql("total_spend", "reached", 2)} AS cac
    FROM ad_spend_summary LEFT JOIN earned USING (channel)
)"""

KPI_MASTER = f"""
WITH {_CHANNEL_KPIS_CTE}
SELECT channel, total_spend::DOUBLE AS total_spend, impressions, clicks,
       {rounded_ratio_sql("total_spend", "clicks", 4)} AS cpc,
       {rounded_ratio_sql("100 * clicks", "impressions", 4)} AS ctr_pct,
       earnings::DOUBLE AS linear_attributed_revenue, reached AS attributed_conversions, roas, cac,
       {rounded_ratio_sql("100 * reached", "clicks", 3)} AS conv_rate
FROM kpis
"""

CHANNEL_SCORECARD = f"""
WITH {_CHANNEL_KPIS_CTE}
SELECT channel, total_spend::DOUBLE AS total_spend, earnings::DOUBLE AS linear_revenue, roas, cac,
       (earnings - total_spend)::DOUBLE AS above_break_even,
       (earnings - 2 * total_spend)::DOUBLE AS above_target,
       CASE WHEN total_spend = 0 THEN 'no_spend' WHEN roas >= 2 THEN 'target'
            WHEN roas >= 1 THEN 'break_even' ELSE 'below' END AS roas_band,
       row_number() OVER (ORDER BY roas DESC, channel) AS roas_rank,
       if(cac IS NULL, NULL, row_number() OVER (ORDER BY cac, channel)) AS cac_rank
FROM kpis
"""

SPEND_VS_REVENUE = f"""
WITH {_CHANNEL_KPIS_CTE}
SELECT channel, total_spend::DOUBLE AS total_spend, earnings::DOUBLE AS linear_attributed_revenue,
       total_spend::DOUBLE AS break_even_revenue, 2 * total_spend::DOUBLE AS target_revenue,
       5 * reached AS bubble_size
FROM kpis WHERE earnings IS NOT NULL
"""

OVERALL_KPIS = f"""
WITH {CONVERSIONS_CTE},
totals AS (
    SELECT (SELECT coalesce(sum(total_spend), 0) FROM ad_spend_summary) AS spent,
           count(*) AS orders, count(revenue) AS priced, coalesce(sum(revenue), 0) AS earned,
           min(revenue) AS lowest, max(revenue) AS highest
    FROM conversions
)
SELECT spent::DOUBLE AS total_spend, orders AS total_conversions, earned::DOUBLE AS total_revenue,
       lowest::DOUBLE AS min_revenue, highest::DOUBLE AS max_revenue,
       {rounded_ratio_sql("earned", "priced", 2)} AS avg_order_value,
       {rounded_ratio_sql("earned", "spent", 3)} AS overall_roas
FROM totals
"""

CAMPAIGN_ROAS = f"""
WITH {PAIRS_CTE}, {DAILY_AD_SPEND_CTE},
earned AS (
    SELECT channel, campaign, round(sum(credit), 2) AS earnings,
           count(DISTINCT conversion_id) AS reached
    FROM model_pairs WHERE model = 'Linear' GROUP BY ALL
), spent AS (
    SELECT channel, coalesce(nullif(campaign, ''), 'unknown') AS campaign, sum(spend) AS cost
    FROM ad_days GROUP BY 1, 2
), campaigns AS (
    SELECT channel, campaign, coalesce(cost, 0) AS cost, coalesce(earnings, 0) AS earnings,
           coalesce(reached, 0) AS reached
    FROM earned FULL JOIN spent USING (channel, campaign) WHERE channel IS NOT NULL
)
SELECT channel, campaign, cost::DOUBLE AS spend, earnings::DOUBLE AS linear_revenue,
       reached AS conversions, {rounded_ratio_sql("earnings", "cost", 3)} AS roas,
       {rounded_ratio_sql("cost", "reached", 2)} AS cac
FROM campaigns
"""

WEEKLY_NEW_CUSTOMER_CAC = f"""
WITH {PATHS_CTE}, {DAILY_AD_SPEND_CTE},
customers AS (
    SELECT date_trunc('week', won_at)::DATE AS week_start, channel, count(*) AS gained
    FROM paths WHERE converted AND touch_seq = 1 GROUP BY ALL
), spent AS (
    SELECT date_trunc('week', spend_date)::DATE AS week_start, channel, sum(spend) AS cost
    FROM ad_days GROUP BY ALL
)
SELECT week_start, channel, coalesce(cost, 0)::DOUBLE AS spend,
       coalesce(gained, 0) AS new_customers,
       {rounded_ratio_sql("coalesce(cost, 0)", "gained", 2)} AS cac
FROM customers FULL JOIN spent USING (week_start, channel) WHERE channel IS NOT NULL
"""

USER_COST_AND_REVENUE = f"""
WITH {TOUCHES}, {CONVERSIONS_CTE}, {DAILY_AD_SPEND_CTE},
spent AS (SELECT channel, spend_date AS day, sum(spend)::DOUBLE AS cost FROM ad_days GROUP BY ALL),
parts AS (
    SELECT user_id, cost / count(*) OVER (PARTITION BY channel, day) AS part
    FROM (SELECT *, touch_timestamp::DATE AS day FROM touches) LEFT JOIN spent USING (channel, day)
), costs AS (SELECT user_id, count(*) AS met, sum(part) AS cost FROM parts GROUP BY ALL),
paid AS (SELECT user_id, count(*) AS orders, sum(revenue) AS amount FROM conversions GROUP BY ALL)
SELECT user_id, coalesce(met, 0) AS touches, coalesce(cost, 0) AS allocated_cost,
       coalesce(orders, 0) AS conversions, coalesce(amount, 0)::DOUBLE AS revenue
FROM costs FULL JOIN paid USING (user_id) WHERE user_id IS NOT NULL
"""
