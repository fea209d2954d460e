"""DuckDB SQL equivalents of the jobs in ``plans.people``."""

from mailgauge.plans.common_sql import WITH_DELIVERIES

PERSON_ACTIVITY = f"""
    {WITH_DELIVERIES}
    SELECT address,
           count(*) FILTER (role = 'sent') AS n_sent,
           count(*) FILTER (role = 'sent' AND n_recipients > 1) AS n_broadcasts_sent,
           count(*) FILTER (role = 'received') AS n_received,
           count(*) FILTER (role = 'received' AND n_recipients = 1) AS n_direct_received,
           count(DISTINCT contact) FILTER (contact <> address) AS n_contacts,
           min(sent_ms) AS first_ms, max(sent_ms) AS last_ms
    FROM (
        SELECT 'received' AS role, recipient AS address, sender AS contact, n_recipients, sent_ms
        FROM deliveries
        UNION ALL SELECT 'addressed', sender, recipient, n_recipients, sent_ms FROM deliveries
        UNION ALL SELECT 'sent', sender, NULL, n_recipients, sent_ms FROM keyed
    )
    GROUP BY ALL
"""

PAIR_TRAFFIC = f"""
    {WITH_DELIVERIES}
    SELECT least(sender, recipient) AS address_a, greatest(sender, recipient) AS address_b,
           count(*) FILTER (sender < recipient) AS n_a_to_b,
           count(*) FILTER (sender > recipient) AS n_b_to_a,
           min(sent_ms) AS first_ms, max(sent_ms) AS last_ms
    FROM deliveries WHERE sender <> recipient GROUP BY ALL
"""

DOMAIN_TRAFFIC = f"""
    {WITH_DELIVERIES},
    routes AS (
        SELECT filename,
               [
                   if('@' IN address,
                      translate(regexp_extract(address, '@([^@]*?)>?$', 1),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                      '(none)')
                   FOR address IN [sender, recipient]
               ] AS domains
        FROM deliveries
    )
    SELECT level, if(level <> 'all', domains[1], NULL) AS sender_domain,
           if(level = 'pair', domains[2], NULL) AS recipient_domain,
           count(*) AS n_deliveries, count(DISTINCT filename) AS n_messages
    FROM (SELECT *, unnest(['pair', 'sender', 'all']) AS level FROM routes) GROUP BY ALL
"""

WEEKDAY_HOUR_ACTIVITY = f"""
    {WITH_DELIVERIES},
    week AS (
        SELECT (hour // 24 + 1)::INT AS local_weekday, (hour % 24)::INT AS local_hour
        FROM range(168) AS hours(hour)
    ),
    timed AS (SELECT *, epoch_ms(sent_ms + tz_offset_min * 60000::BIGINT) AS clock FROM keyed)
    SELECT local_weekday, local_hour, count(filename) AS n_messages,
           count(*) FILTER (n_recipients > 1) AS n_broadcasts, count(DISTINCT sender) AS n_senders
    FROM week LEFT JOIN timed ON isodow(clock) = local_weekday AND hour(clock) = local_hour
    GROUP BY ALL
"""

FREQUENT_RECIPIENT_GROUPS = f"""
    {WITH_DELIVERIES},
    together AS (
        SELECT filename, a.recipient AS address_1, b.recipient AS address_2
        FROM deliveries a JOIN deliveries b USING (filename) WHERE a.recipient < b.recipient
        QUALIFY count(*) OVER (PARTITION BY address_1, address_2) >= 10
    )
    SELECT address_1, address_2, NULL::VARCHAR AS address_3, count(*) AS n_messages
    FROM together GROUP BY ALL
    UNION ALL
    SELECT address_1, a.address_2, b.address_2, count(*)
    FROM together a JOIN together b USING (filename, address_1) WHERE a.address_2 < b.address_2
    GROUP BY ALL HAVING count(*) >= 10
"""

SIMILAR_CORRESPONDENTS = f"""
    {WITH_DELIVERIES},
    audiences AS (
        SELECT *, count(*) OVER (PARTITION BY sender) AS size
        FROM (SELECT DISTINCT sender, recipient FROM deliveries) QUALIFY size >= 5
    )
    SELECT a.sender AS sender_a, b.sender AS sender_b,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b USING (recipient) WHERE a.sender < b.sender
    GROUP BY a.sender, b.sender, a.size, b.size HAVING similarity >= 0.6
"""
