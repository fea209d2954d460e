"""DuckDB reference queries for the exact values that ``plans.estimates`` approximates."""

from mailgauge.plans.common_sql import WITH_DELIVERIES, WITH_REPLIES

COMMON_THREADS = f"""
    {WITH_DELIVERIES}
    SELECT thread_key, count(*) AS n FROM keyed
    GROUP BY ALL HAVING 200 * n >= (SELECT count(*) FROM messages)
"""

EXACT_CORRESPONDENTS = f"""
    {WITH_DELIVERIES}
    SELECT address,
           (SELECT count(DISTINCT sender) FROM deliveries WHERE recipient = address),
           (SELECT count(DISTINCT recipient) FROM deliveries WHERE sender = address)
    FROM (SELECT sender AS address FROM messages UNION SELECT recipient FROM deliveries) ORDER BY 1
"""

EXACT_ACTIVITY = f"""
    {WITH_DELIVERIES}
    SELECT period, count(*), list_unique(list(sender) || flatten(list(audience))),
           list_unique(flatten(list([[sender, recipient] FOR recipient IN audience])))
    FROM (SELECT *, unnest([strftime(sent_day, '%Y-%m'), 'all']) AS period FROM keyed)
    WHERE sent_day IS NOT NULL GROUP BY ALL ORDER BY 1
"""

EXACT_LAGS = (
    f"{WITH_REPLIES} SELECT lag_ms FROM first_answers WHERE lag_ms NOT NULL ORDER BY 1"
)
