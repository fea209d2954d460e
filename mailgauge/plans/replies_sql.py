"""DuckDB SQL equivalents of the jobs in ``plans.replies``."""

from mailgauge.plans.common_sql import WITH_REPLIES

REPLY_CANDIDATES = f"{WITH_REPLIES} FROM candidates"
REPLIES_TURN = f"{WITH_REPLIES} FROM turn_pairs"
REPLIES_FIRST = f"{WITH_REPLIES} FROM first_pairs"
REPLIES_WORDS = f"{WITH_REPLIES} FROM words_pairs"

_FASTEST = f"""
    {WITH_REPLIES}
    SELECT rank::INT AS rank, original_file, reply_file, original_subject, reply_subject,
           original_ms, lag_ms
    FROM ranked_pairs WHERE rank <= 5
"""
FASTEST_REPLIES_TURN = f"{_FASTEST} AND rule = 'turn'"
FASTEST_REPLIES_FIRST = f"{_FASTEST} AND rule = 'first'"
FASTEST_REPLIES_WORDS = f"{_FASTEST} AND rule = 'words'"

REPLY_RECORDS = f"""
    {WITH_REPLIES}
    SELECT original_file, reply_file, o AS original, r AS reply, lag_ms
    FROM first_pairs
    JOIN messages o ON o.filename = original_file
    JOIN messages r ON r.filename = reply_file
"""

REPLY_RULE_AGREEMENT = f"""
    {WITH_REPLIES}
    SELECT 'turn' IN rules AS in_turn, 'first' IN rules AS in_first, 'words' IN rules AS in_words,
           count(*) AS n_pairs, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms
    FROM (
        SELECT original_file, reply_file, lag_ms, list(rule) AS rules FROM ranked_pairs GROUP BY ALL
    )
    GROUP BY ALL
"""

REPLIES_WITHOUT_LIMIT = f"""
    {WITH_REPLIES} SELECT filename, recipient, reply_file, lag_ms FROM first_answers
"""

REPLY_LAG_HISTOGRAM = f"""
    {WITH_REPLIES},
    bands AS (
        SELECT from_minutes, lead(from_minutes) OVER (ORDER BY from_minutes) AS to_minutes
        FROM unnest([0, 1, 5, 20, 30, 60, 1440, 10080]) AS bounds(from_minutes)
    )
    SELECT from_minutes, n,
           sum(n) OVER (ORDER BY from_minutes) / nullif(sum(n) OVER (), 0) AS cumulative_share
    FROM (
        SELECT from_minutes, count(lag_ms) AS n
        FROM bands LEFT JOIN first_answers
          ON lag_ms >= from_minutes * 60000 AND (to_minutes IS NULL OR lag_ms < to_minutes * 60000)
        GROUP BY ALL
    )
"""

RESPONSE_TIMES_BY_PERSON = f"""
    {WITH_REPLIES}
    SELECT responder, len(lags) AS n_pairs, lags[1] AS min_lag_ms,
           lags[(n_pairs + 1) // 2] AS median_lag_ms, lags[(9 * n_pairs + 9) // 10] AS p90_lag_ms,
           list_avg(lags) AS mean_lag_ms
    FROM (
        SELECT reply_sender AS responder, list_sort(list(lag_ms)) AS lags
        FROM turn_pairs GROUP BY ALL
    )
"""

UNANSWERED_DIRECT_MAIL = f"""
    {WITH_REPLIES}
    SELECT recipient, count(*) AS n_direct, count(*) FILTER (unanswered) AS n_unanswered,
           first(filename ORDER BY sent_ms, filename) FILTER (unanswered) AS oldest_file
    FROM (SELECT *, lag_ms IS NULL OR lag_ms >= 3600000 AS unanswered FROM first_answers)
    WHERE n_recipients = 1 AND recipient <> sender GROUP BY ALL
"""

BROADCAST_RESPONSE_RATES = f"""
    {WITH_REPLIES}
    SELECT sender, count(DISTINCT filename) AS n_broadcasts, count(*) AS n_deliveries,
           count(*) FILTER (lag_ms < 3600000) AS n_answered,
           n_broadcasts - count(DISTINCT filename) FILTER (lag_ms < 3600000) AS n_ignored,
           n_answered / n_deliveries AS response_rate
    FROM first_answers WHERE n_recipients > 1 GROUP BY sender
"""

REPLY_SPEED_BY_CATEGORY = f"""
    {WITH_REPLIES},
    labelled AS (SELECT DISTINCT filename, category FROM mail_categories WHERE category NOT NULL),
    waits AS (SELECT original_file AS filename, min(lag_ms) AS wait_ms FROM answers GROUP BY ALL)
    SELECT coalesce(category, '(unlabelled)') AS category, count(*) AS n_messages,
           count(wait_ms) AS n_answered,
           list(wait_ms ORDER BY wait_ms NULLS LAST)[(n_answered + 1) // 2] AS median_wait_ms
    FROM messages LEFT JOIN labelled USING (filename) LEFT JOIN waits USING (filename)
    WHERE sent_ms IS NOT NULL
    GROUP BY 1
"""
