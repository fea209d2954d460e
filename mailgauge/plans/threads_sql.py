"""DuckDB SQL equivalents of the jobs in ``plans.threads``."""

from mailgauge.plans.common_sql import MESSAGE_COLUMNS, WITH_DELIVERIES

SUBJECT_KEYS = f"""
    {WITH_DELIVERIES}
    SELECT filename, thread_key,
           list_filter(words, lambda word, i: list_position(words, word) = i) AS words
    FROM keyed
"""

THREAD_SUMMARY = f"""
    {WITH_DELIVERIES}
    SELECT thread_key, count(*) AS n_messages, count(DISTINCT sender) AS n_senders,
           list_unique(list(sender) || flatten(list(audience)))::BIGINT AS n_people,
           min(sent_ms) AS first_ms, max(sent_ms) AS last_ms,
           first(filename ORDER BY sent_ms, filename) FILTER (sent_ms NOT NULL) AS first_file,
           first(sender ORDER BY sent_ms, filename) FILTER (sent_ms NOT NULL) AS starter
    FROM keyed GROUP BY ALL
"""

SAMPLE_THREADS = f"""
    {WITH_DELIVERIES} SELECT {MESSAGE_COLUMNS} FROM keyed WHERE sha256(thread_key) < '1a'
"""

SESSIONS_OF_KEYED_MESSAGES = """
    SELECT thread_key, min(sent_ms) AS start_ms, max(sent_ms) AS end_ms, count(*) AS n_messages,
           count(DISTINCT sender) AS n_senders
    FROM (
        SELECT *, count(*) FILTER (gap >= 3600000) OVER (PARTITION BY thread_key ORDER BY sent_ms)
                      AS session_no
        FROM (
            SELECT *, sent_ms - lag(sent_ms) OVER (PARTITION BY thread_key ORDER BY sent_ms) AS gap
            FROM keyed WHERE sent_ms IS NOT NULL
        )
    )
    GROUP BY thread_key, session_no
"""

THREAD_SESSIONS = f"{WITH_DELIVERIES} {SESSIONS_OF_KEYED_MESSAGES}"
