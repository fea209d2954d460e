"""Recursive DuckDB reference queries for ``plans.graphs``, advancing one hop per iteration."""

from mailgauge.plans.common_sql import REPLY_CTES, MESSAGES_CTE

_WITH_RECURSIVE = f"WITH RECURSIVE {MESSAGES_CTE}, {REPLY_CTES}"

REPLY_TREES = f"""
    {_WITH_RECURSIVE},
    parents AS MATERIALIZED (
        SELECT reply_file AS filename,
               first(original_file ORDER BY lag_ms, original_file DESC) AS parent_file
        FROM candidates GROUP BY ALL
    ),
    trees AS (
        SELECT filename, NULL::VARCHAR AS parent_file, filename AS root_file, 0::BIGINT AS depth
        FROM messages ANTI JOIN parents USING (filename)
        UNION ALL
        SELECT parents.*, root_file, depth + 1
        FROM parents JOIN trees ON parents.parent_file = trees.filename
    )
    SELECT *, count(*) OVER (PARTITION BY root_file) AS tree_size FROM trees
"""

CONTACT_COMPONENTS = f"""
    {_WITH_RECURSIVE},
    links AS MATERIALIZED (
        SELECT sender, recipient FROM deliveries WHERE sender <> recipient
        INTERSECT
        SELECT recipient, sender FROM deliveries
    ),
    named(address, component) USING KEY (address) AS (
        SELECT DISTINCT sender, sender FROM links
        UNION ALL (
            SELECT recipient, min(changed.component)
            FROM named changed
            JOIN links ON sender = changed.address
            JOIN recurring.named known ON known.address = recipient
            WHERE changed.component < known.component GROUP BY ALL
        )
    )
    SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM named
"""

ADDRESS_RANK = f"""
    {_WITH_RECURSIVE},
    nodes AS MATERIALIZED (
        SELECT address, 1 / count(*) OVER () AS even_share
        FROM (SELECT sender AS address FROM messages UNION SELECT recipient FROM deliveries)
    ),
    shares AS MATERIALIZED (
        SELECT sender, recipient, count(*) / sum(count(*)) OVER (PARTITION BY sender) AS share
        FROM deliveries WHERE sender <> recipient GROUP BY sender, recipient
    ),
    scores AS (
        SELECT 0 AS step, address, even_share AS score FROM nodes
        UNION ALL
        SELECT step + 1, address,
               0.15 * even_share + 0.85 * (coalesce(received, 0) + even_share * (
                   SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN shares ON sender = address
               ))
        FROM scores JOIN nodes USING (address)
        LEFT JOIN (
            SELECT recipient AS address, sum(score * share) AS received
            FROM scores JOIN shares ON sender = scores.address GROUP BY recipient
        ) USING (address)
        WHERE step < 20
    )
    SELECT address, score FROM scores WHERE step = 20
"""

EARLIEST_REACH = f"""
    {_WITH_RECURSIVE},
    reached(address, reached_ms) USING KEY (address) AS (
        SELECT address, epoch_ms(TIMESTAMP '2024-07-01')
        FROM leaders WHERE kind = 'broadcast' AND rank = 1
        UNION ALL (
            SELECT recipient, min(sent_ms)
            FROM reached changed
            JOIN deliveries ON sender = changed.address AND sent_ms > changed.reached_ms
            LEFT JOIN recurring.reached known ON known.address = recipient
            WHERE known.address IS NULL OR sent_ms < known.reached_ms GROUP BY ALL
        )
    )
    SELECT *, (
               SELECT min(filename) FROM deliveries JOIN reached teller ON sender = teller.address
               WHERE recipient = hearer.address AND sent_ms = hearer.reached_ms
                 AND sent_ms > teller.reached_ms
           ) AS via_file
    FROM reached hearer
"""
