"""DuckDB reference queries for the ground truth that ``plans.models`` returns with predictions."""

from mailgauge.plans.common_sql import WITH_DELIVERIES, WITH_REPLIES

_TEST_CASES = """
    FROM first_answers WHERE sender <> recipient AND sent_ms >= epoch_ms(TIMESTAMP '2024-10-01')
"""

ANSWERED_CASES = f"""
    {WITH_REPLIES}
    SELECT filename, recipient, coalesce(lag_ms < 3600000, false) AS answered {_TEST_CASES}
"""

LAG_CASES = f"""
    {WITH_REPLIES} SELECT filename, recipient, lag_ms {_TEST_CASES} AND lag_ms < 86400000
"""

ACTUAL_COUNTS = f"""
    {WITH_DELIVERIES}
    SELECT recipient, sent_day, coalesce(n, 0) AS actual
    FROM (
        SELECT DISTINCT recipient, DATE '2024-10-01' + unnest(range(28))::INT AS sent_day
        FROM deliveries d WHERE d.sent_day BETWEEN '2024-09-03' AND '2024-09-30'
    )
    LEFT JOIN daily_counts USING (recipient, sent_day)
"""

CONSENSUS_LABELS = """
    SELECT filename, label, right(filename, 5) IN ('0.txt', '5.txt') AS held_out
    FROM mail_records LEFT JOIN (
        SELECT filename, category AS label
        FROM (SELECT DISTINCT * FROM mail_categories WHERE category IS NOT NULL)
        GROUP BY filename, category
        QUALIFY row_number() OVER (
            PARTITION BY filename ORDER BY sum(coalesce(votes, 0)) DESC, category
        ) = 1
    ) USING (filename)
"""

MAIL_HABITS = f"""
    {WITH_DELIVERIES}
    SELECT sender, count(*) AS n_sent,
           (SELECT count(*) FROM deliveries WHERE recipient = keyed.sender) AS n_received,
           avg((n_recipients > 1)::INT) AS broadcast_share
    FROM keyed GROUP BY sender
"""
