"""Shared SQL fragments for the DuckDB reference queries used to test the jobs.

They implement each definition directly, with joins and ``NOT EXISTS``, to stay independent of
the algorithms in the Spark operators. Each is a list of common table expressions (CTEs).
"""

MESSAGE_COLUMNS = (
    "filename, sender, recipients, sent_ms, tz_offset_min, sent_day, subject, defects"
)

MESSAGES_CTE = "messages AS (FROM mail_records)"

# The following CTEs require a table named messages.
DELIVERY_CTES = r"""
    keyed AS (
        SELECT *, list_distinct(recipients) AS audience, len(audience) AS n_recipients,
               regexp_replace(subject, '^(?:[Rr][Ee]:[\s\x0b]*)+', '') AS thread_key,
               regexp_extract_all(subject, '[^\s\x0b]+') AS words
        FROM messages
    ),
    deliveries AS (
        SELECT * EXCLUDE (audience, recipients, defects), unnest(audience) AS recipient FROM keyed
    ),
    daily_counts AS (SELECT recipient, sent_day, count(*) AS n FROM deliveries GROUP BY ALL),
    credited AS (
        SELECT 'direct' AS kind, audience[1] AS address, sent_day FROM keyed WHERE n_recipients = 1
        UNION ALL
        SELECT 'broadcast', sender, sent_day FROM keyed WHERE n_recipients > 1
    ),
    leaders AS (
        SELECT kind,
               row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, address)::INT AS rank,
               address, count(*) AS n
        FROM credited GROUP BY kind, address
    )
"""

_PAIR_COLUMNS = """
    o.filename AS original_file, r.filename AS reply_file, o.sender AS original_sender,
    r.sender AS reply_sender, r.sent_ms - o.sent_ms AS lag_ms
"""
_REPLY_JOIN = """
    deliveries o JOIN deliveries r
    ON o.recipient = r.sender AND o.sender = r.recipient AND r.sent_ms > o.sent_ms
"""

REPLY_CTES = f"""
    {DELIVERY_CTES},
    answers AS (SELECT {_PAIR_COLUMNS} FROM {_REPLY_JOIN} AND o.thread_key = r.thread_key),
    candidates AS (FROM answers WHERE lag_ms < 3600000),
    first_pairs AS (
        FROM candidates
        QUALIFY rank() OVER (PARTITION BY original_file, reply_sender ORDER BY lag_ms) = 1
    ),
    turn_pairs AS (
        SELECT {_PAIR_COLUMNS} FROM {_REPLY_JOIN} AND o.thread_key = r.thread_key
        WHERE r.sent_ms - o.sent_ms < 1200000 AND NOT EXISTS (
            FROM deliveries x
            WHERE x.thread_key = o.thread_key
              AND least(x.sender, x.recipient) = least(o.sender, o.recipient)
              AND greatest(x.sender, x.recipient) = greatest(o.sender, o.recipient)
              AND (x.sent_ms > o.sent_ms OR x.sent_ms = o.sent_ms AND x.filename > o.filename)
              AND (x.sent_ms < r.sent_ms OR x.sent_ms = r.sent_ms AND x.filename < r.filename)
        )
    ),
    words_pairs AS (
        SELECT {_PAIR_COLUMNS} FROM {_REPLY_JOIN}
        WHERE r.sent_ms - o.sent_ms <= 1800000
          AND len(o.words) > 0 AND list_has_all(r.words, o.words)
        QUALIFY row_number() OVER (
            PARTITION BY r.filename ORDER BY o.sent_ms DESC, o.filename DESC
        ) = 1
    ),
    ranked_pairs AS (
        SELECT pairs.*, o.subject AS original_subject, r.subject AS reply_subject,
               o.sent_ms AS original_ms, r.sent_ms AS reply_ms, r.tz_offset_min AS reply_offset,
               row_number() OVER (
                   PARTITION BY rule ORDER BY lag_ms, original_file, reply_file
               ) AS rank
        FROM (
            SELECT 'turn' AS rule, * FROM turn_pairs
            UNION ALL SELECT 'first', * FROM first_pairs
            UNION ALL SELECT 'words', * FROM words_pairs
        ) pairs
        JOIN messages o ON o.filename = original_file
        JOIN messages r ON r.filename = reply_file
    ),
    first_answers AS (
        SELECT d.*, reply_file, lag_ms
        FROM deliveries d
        LEFT JOIN answers ON original_file = d.filename AND reply_sender = d.recipient
        WHERE d.sent_ms IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY d.filename, d.recipient ORDER BY lag_ms, reply_file
        ) = 1
    )
"""

WITH_DELIVERIES = f"WITH {MESSAGES_CTE}, {DELIVERY_CTES}"
WITH_REPLIES = f"WITH {MESSAGES_CTE}, {REPLY_CTES}"
