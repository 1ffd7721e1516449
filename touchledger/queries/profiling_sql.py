"""DuckDB SQL for the profiling reports."""

from touchledger import schemas
from touchledger.queries.ingestion_sql import CLEAN_CONVERSIONS, CLEAN_TOUCHES
from touchledger.queries.kpis_sql import SPEND_RATES
from touchledger.queries.shared_sql import CONVERSIONS_CTE, TOUCHES

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           {len(schema)}::BIGINT AS column_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count
    FROM {table}"""
    for table, schema in (
        ("web_touch_logs", schemas.TOUCH_LOG),
        ("crm_conversions", schemas.CRM_ORDERS),
        ("ad_spend_summary", schemas.SPEND_SUMMARY),
    )
    for column in schema.names
)

CLEAN_TABLE_COMPLETENESS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {len(schema)}::BIGINT AS column_count,
           {" + ".join(f"count(*) - count({column})" for column in schema.names)} AS missing_cells
    FROM ({query})"""
    for table, schema, query in (
        ("touchpoints", schemas.TOUCHPOINTS, CLEAN_TOUCHES),
        ("conversions", schemas.CONVERSIONS, CLEAN_CONVERSIONS),
        ("ad_spend", schemas.AD_SPEND, SPEND_RATES),
    )
)

TOUCH_VOCABULARY = f"""
WITH {TOUCHES}
SELECT 'channel' AS column_name, channel AS value, count(*) AS row_count FROM touches GROUP BY 2
UNION ALL SELECT 'campaign', campaign, count(*) FROM touches GROUP BY 2
"""

DUPLICATE_TOUCHES = """
SELECT user_id, touch_timestamp, channel, min(log_id) AS kept_log_id, count(*) - 1 AS removed_rows,
       count(DISTINCT log_id) AS distinct_log_ids,
       count(DISTINCT coalesce(nullif(campaign, ''), 'unknown')) AS distinct_campaigns
FROM web_touch_logs GROUP BY ALL HAVING count(*) > 1
"""

TOUCH_PROFILE = f"""
WITH {TOUCHES}
SELECT (SELECT count(*) FROM web_touch_logs) AS raw_rows, count(*) AS clean_rows,
       count(DISTINCT user_id) AS users, min(touch_timestamp) AS earliest_touch,
       max(touch_timestamp) AS latest_touch,
       avg(total_touches) FILTER (touch_seq = 1) AS mean_depth_by_user,
       avg(total_touches) AS mean_depth_by_row,
       5 * count(*) - count(touch_timestamp) - count(channel) - 3 * count(user_id) AS missing_cells
FROM numbered
"""

CHANNEL_TOUCH_FREQUENCY = f"""
WITH {TOUCHES}
SELECT channel, count(*) AS touches, count(*) FILTER (touch_position = 'first') AS first_touches,
       count(*) FILTER (touch_position = 'last') AS last_touches
FROM numbered WHERE channel IS NOT NULL GROUP BY channel
"""

TOUCHES_BY_CAMPAIGN = f"""
WITH {TOUCHES}
SELECT campaign, count(*) AS touches,
       floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10 AS pct_of_touches,
       row_number() OVER (ORDER BY count(*) DESC, campaign) AS size_rank
FROM touches GROUP BY campaign
"""

JOURNEY_DEPTH_HISTOGRAM = f"""
WITH {TOUCHES}
SELECT total_touches, count(*) AS users FROM numbered WHERE touch_seq = 1 GROUP BY ALL
"""

DAILY_CONVERSIONS = f"""
WITH {CONVERSIONS_CTE}
SELECT conversion_timestamp::DATE AS date, count(*) AS conversions,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM conversions WHERE conversion_timestamp IS NOT NULL GROUP BY ALL
"""
