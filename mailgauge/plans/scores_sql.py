"""Model evaluation metrics in DuckDB SQL. Each metric reads the job's output as ``result``."""

from mailgauge.functions.clock import epoch_ms
from mailgauge.plans.common_sql import WITH_DELIVERIES, WITH_REPLIES
from mailgauge.plans.models import CUTOFF

CUTOFF_MS = epoch_ms(CUTOFF)

AREA_UNDER_ROC = """
    SELECT (avg(place) FILTER (answered) - (count(*) FILTER (answered) + 1) / 2)
           / count(*) FILTER (NOT answered)
    FROM (
        SELECT answered,
               rank() OVER (ORDER BY probability)
               + (count(*) OVER (PARTITION BY probability) - 1) / 2 AS place
        FROM result
    )
"""

LAG_ERROR_VS_MEDIAN = f"""
    {WITH_REPLIES}
    SELECT avg(abs(ln(lag_ms / predicted_ms))) / avg(abs(ln(lag_ms / (
        SELECT median(lag_ms) FROM first_answers
        WHERE sent_ms < {CUTOFF_MS} AND lag_ms < 86400000 AND sender <> recipient
    ))))
    FROM result
"""

ACCURACY_GAIN_VS_MAJORITY_CLASS = """
    SELECT avg((predicted = label)::INT)
           - avg((label = (SELECT mode(label) FROM result WHERE NOT held_out))::INT)
    FROM result WHERE held_out AND label IS NOT NULL
"""

HITS_VS_POPULARITY_BASELINE = f"""
    {WITH_DELIVERIES},
    pairs AS (
        SELECT DISTINCT sender, recipient AS suggested, sent_ms < {CUTOFF_MS} AS earlier
        FROM deliveries WHERE sender <> recipient
    ),
    most_popular AS (
        FROM (SELECT DISTINCT sender FROM pairs WHERE earlier)
        CROSS JOIN (SELECT suggested, count(*) AS n FROM pairs WHERE earlier GROUP BY ALL)
        ANTI JOIN (FROM pairs WHERE earlier) USING (sender, suggested)
        WHERE sender <> suggested
        QUALIFY row_number() OVER (PARTITION BY sender ORDER BY n DESC, suggested) <= 5
    )
    SELECT (SELECT count(*) FROM result JOIN pairs USING (sender, suggested))
           / (SELECT count(*) FROM most_popular JOIN pairs USING (sender, suggested))
"""

FORECAST_ERROR_VS_RECENT_MEAN = f"""
    {WITH_DELIVERIES}
    SELECT sum((actual - forecast) ** 2) / sum((actual - recent) ** 2)
    FROM result JOIN (
        SELECT recipient, count(*) / 28 AS recent FROM deliveries
        WHERE DATE '{CUTOFF}' - sent_day BETWEEN 1 AND 28 GROUP BY ALL
    ) USING (recipient)
"""

_WITH_ACTIVITY_FEATURES = """
    WITH axes AS (
        SELECT *, ln(1 + n_sent) AS x, ln(1 + n_received) AS y, broadcast_share AS z FROM result
    ),
    points AS (
        SELECT cluster_no,
               [x / stddev_pop(x) OVER (), y / stddev_pop(y) OVER (), z / stddev_pop(z) OVER ()]
                   AS p
        FROM axes
    ),
    centres AS (SELECT cluster_no, [avg(p[1]), avg(p[2]), avg(p[3])] AS c FROM points GROUP BY 1)
"""

VARIANCE_WITHIN_CLUSTERS = f"""
    {_WITH_ACTIVITY_FEATURES}
    SELECT avg(list_distance(p, c) ** 2) / 3 FROM points JOIN centres USING (cluster_no)
"""

NEAREST_CENTROID_AGREEMENT = f"""
    {_WITH_ACTIVITY_FEATURES}
    SELECT avg((cluster_no = (
        SELECT cluster_no FROM centres ORDER BY list_distance(p, c) LIMIT 1
    ))::INT)
    FROM points
"""

RECIPROCAL_EDGES = f"""
    {WITH_DELIVERIES}
    SELECT sender, recipient FROM deliveries WHERE sender <> recipient
    INTERSECT SELECT recipient, sender FROM deliveries
"""

MODULARITY = f"""
    SELECT sum(inside) / sum(ends) - sum(ends ** 2) / sum(ends) ** 2
    FROM (
        SELECT count(*) FILTER (a.community = b.community) AS inside, count(*) AS ends
        FROM ({RECIPROCAL_EDGES}) JOIN result a ON a.address = sender JOIN result b ON b.address = recipient
        GROUP BY a.community
    )
"""
