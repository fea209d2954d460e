"""DuckDB reference queries that fully recompute the results of ``plans.upkeep``."""

from mailgauge.plans.common_sql import (
    DELIVERY_CTES,
    MESSAGE_COLUMNS,
    REPLY_CTES,
    WITH_DELIVERIES,
    WITH_REPLIES,
)
from mailgauge.plans.parsing_sql import PARSED_MESSAGES

LOADED_MESSAGES = f"""
    SELECT parsed.*, if(modified_at < TIMESTAMPTZ '2024-07-01 00:00:00+00', 1, 2) AS run_no
    FROM ({PARSED_MESSAGES}) parsed JOIN mail_files USING (filename)
"""

LATEST_REVISIONS = f"""
    SELECT {MESSAGE_COLUMNS}, revision_id FROM mail_revisions
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY revised_at DESC, revision_id DESC) = 1
"""

MERGED_MESSAGES = f"""
    ({LATEST_REVISIONS})
    UNION ALL
    SELECT {MESSAGE_COLUMNS}, NULL FROM mail_records ANTI JOIN mail_revisions USING (filename)
"""

CHANGED_DAILY_COUNTS = f"""
    SELECT recipient, sent_day,
           sum(n_before)::BIGINT AS n_before, sum(n_after)::BIGINT AS n_after
    FROM (
        ({WITH_DELIVERIES} SELECT *, n AS n_before, 0 AS n_after FROM daily_counts)
        UNION ALL
        (WITH messages AS ({MERGED_MESSAGES}), {DELIVERY_CTES} SELECT *, 0, n FROM daily_counts)
    )
    GROUP BY ALL HAVING sum(n_before) <> sum(n_after)
"""

CHANGED_REPLIES = f"""
    SELECT original_file, reply_file, before.lag_ms AS lag_before_ms, after.lag_ms AS lag_after_ms
    FROM ({WITH_REPLIES} FROM turn_pairs) before
    FULL JOIN (WITH messages AS ({MERGED_MESSAGES}), {REPLY_CTES} FROM turn_pairs) after
    USING (original_file, reply_file)
    WHERE before.lag_ms IS DISTINCT FROM after.lag_ms
"""
