"""DuckDB SQL batch queries that compute the final results of ``plans.streams`` from full tables."""

from mailgauge.plans.common_sql import REPLY_CTES
from mailgauge.plans.parsing_sql import PARSED_MESSAGES
from mailgauge.plans.threads_sql import SESSIONS_OF_KEYED_MESSAGES
from mailgauge.plans.upkeep_sql import LATEST_REVISIONS

_WITH_FEED = f"WITH messages AS (SELECT DISTINCT * FROM mail_feed), {REPLY_CTES}"

LANDED_MESSAGES = f"""
    SELECT parsed.*, timezone('UTC', modified_at)::DATE AS landed_day
    FROM ({PARSED_MESSAGES}) parsed JOIN mail_files USING (filename)
"""

REVISED_MESSAGES = f"""
    SELECT *, filename NOT IN (SELECT filename FROM mail_records) AS inserted
    FROM ({LATEST_REVISIONS})
"""

DAILY_COUNTS = f"{_WITH_FEED} FROM daily_counts"

LEADERS = f"{_WITH_FEED} FROM leaders WHERE rank <= 5"

BROADCAST_BURSTS = f"""
    {_WITH_FEED}
    SELECT sender, window_start_ms, count(*) AS n_broadcasts,
           sum(n_recipients)::BIGINT AS n_deliveries
    FROM (
        SELECT *, (floor(sent_ms / 900000)::BIGINT - unnest(range(4))) * 900000 AS window_start_ms
        FROM keyed WHERE n_recipients > 1 AND sent_ms IS NOT NULL
    )
    GROUP BY ALL HAVING n_broadcasts >= 3
"""

FEED_HEALTH = f"""
    {_WITH_FEED}
    SELECT timezone('UTC', arrived_at)::DATE AS arrival_day, count(*) AS n_messages,
           count(*) FILTER (len(defects) > 0) AS n_defective,
           count(*) FILTER (epoch_us(arrived_at) // 1000 - sent_ms > 3600000) AS n_late,
           count(*) FILTER (epoch_us(arrived_at) // 1000 < sent_ms) AS n_future,
           count(*) FILTER (sent_ms IS NULL) AS n_undated
    FROM messages GROUP BY ALL
"""

FEED_DEFECTS = (
    "SELECT DISTINCT filename, unnest(list_distinct(defects)) AS defect FROM mail_feed"
)

REPLY_CANDIDATES = (
    f"{_WITH_FEED} SELECT original_file, reply_file, lag_ms FROM candidates"
)

TURN_REPLIES = f"{_WITH_FEED} SELECT original_file, reply_file, lag_ms FROM turn_pairs"

UNANSWERED_MAIL = f"""
    {_WITH_FEED}
    SELECT filename, sender, recipient, sent_ms + 3600000 AS due_ms
    FROM deliveries ANTI JOIN candidates ON original_file = filename
    WHERE n_recipients = 1 AND recipient <> sender
      AND (sent_ms + 3600000) * 1000 <= (SELECT epoch_us(max(arrived_at)) FROM mail_feed)
"""

THREAD_SESSIONS = f"{_WITH_FEED} {SESSIONS_OF_KEYED_MESSAGES}"
