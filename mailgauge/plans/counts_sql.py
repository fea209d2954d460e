"""DuckDB reference queries for ``plans.counts``."""

from mailgauge.plans.common_sql import WITH_DELIVERIES, WITH_REPLIES

DAILY_COUNTS = (
    f"{WITH_DELIVERIES} FROM daily_counts ORDER BY recipient, sent_day NULLS FIRST"
)

DAILY_COUNTS_IN_ZONE = f"""
    {WITH_DELIVERIES}
    SELECT recipient,
           timezone('America/Los_Angeles', timezone('UTC', epoch_ms(sent_ms)))::DATE AS zone_day,
           count(*) AS n
    FROM deliveries GROUP BY ALL
"""

DAILY_COUNT_TRENDS = f"""
    {WITH_DELIVERIES}
    SELECT *, n >= 5 AND 28 * n > 3 * n_prior AS surge
    FROM (
        SELECT recipient, d.sent_day, d.n,
               sum(if(d.sent_day - e.sent_day BETWEEN 0 AND 6, e.n, 0))::BIGINT AS n_week,
               sum(if(d.sent_day - e.sent_day BETWEEN 1 AND 28, e.n, 0))::BIGINT AS n_prior
        FROM daily_counts d JOIN daily_counts e USING (recipient)
        WHERE d.sent_day IS NOT NULL GROUP BY ALL
    )
"""

TOP_DIRECT_AND_BROADCAST = (
    f"{WITH_DELIVERIES} SELECT kind, address, n FROM leaders WHERE rank = 1"
)

MONTHLY_LEADERS = f"""
    {WITH_DELIVERIES}
    SELECT sent_month, kind,
           row_number() OVER (PARTITION BY sent_month, kind ORDER BY n DESC, address)::INT AS rank,
           address, n
    FROM (
        SELECT strftime(sent_day, '%Y-%m') AS sent_month, kind, address, count(*) AS n
        FROM credited WHERE sent_day IS NOT NULL GROUP BY ALL
    )
    QUALIFY rank <= 5
"""

DIRECT_COUNTS = f"""
    {WITH_DELIVERIES}
    SELECT recipient, count(*) AS n FROM deliveries WHERE n_recipients = 1 GROUP BY ALL
"""

BROADCAST_COUNTS = f"""
    {WITH_DELIVERIES} SELECT sender, count(*) AS n FROM keyed WHERE n_recipients > 1 GROUP BY ALL
"""

CORPUS_TOTALS = f"""
    {WITH_DELIVERIES}
    SELECT count(*) AS n_messages,
           count(*) FILTER (n_recipients = 1) AS n_direct,
           count(*) FILTER (n_recipients > 1) AS n_broadcast,
           count(*) FILTER (n_recipients = 0) AS n_unaddressed,
           (SELECT count(*) FROM deliveries) AS n_deliveries,
           count(*) FILTER (sent_ms IS NULL) AS n_undated,
           count(*) FILTER (len(defects) > 0) AS n_defective
    FROM keyed
"""

DELIVERIES = f"""
    {WITH_DELIVERIES}
    SELECT filename, recipient, sender, sent_ms, sent_day, subject, thread_key FROM deliveries
"""

SPLIT_BY_AUDIENCE = f"""
    {WITH_DELIVERIES}
    SELECT filename, sender,
           CASE n_recipients WHEN 0 THEN 'none' WHEN 1 THEN 'direct' ELSE 'broadcast' END
               AS audience,
           n_recipients::INT AS n_recipients,
           if(n_recipients = 1, keyed.audience[1], NULL) AS sole_recipient
    FROM keyed
"""

SENDER_TOTALS = f"""
    {WITH_REPLIES}
    SELECT sender, count(*) AS n_messages,
           (SELECT count(*) FROM deliveries d WHERE d.sender = m.sender) AS n_deliveries,
           (SELECT count(*) FROM candidates WHERE original_sender = m.sender) AS n_candidates
    FROM messages m GROUP BY sender
"""
