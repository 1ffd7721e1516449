"""DuckDB SQL for the cleaned tables."""

from touchledger.queries.shared_sql import TOUCHES, to_utc_sql

CLEAN_TOUCHES = f"""
WITH {TOUCHES}
SELECT log_id, user_id, {to_utc_sql("touch_timestamp")} AS touch_time, channel, campaign, touch_seq,
       total_touches, touch_position
FROM numbered
"""

CLEAN_CONVERSIONS = f"""
SELECT conversion_id, user_id, {to_utc_sql("conversion_timestamp")} AS converted_at,
       revenue::DOUBLE AS revenue, status, 1::BIGINT AS converted,
       conversion_timestamp::DATE AS date
FROM crm_conversions WHERE status = 'Completed'
"""

ORDERED_TOUCHES = f"""
WITH {TOUCHES}
SELECT row_number() OVER (ORDER BY user_id, touch_timestamp, log_id) AS export_position, *
FROM touches
"""
