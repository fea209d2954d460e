"""Near-duplicate grouping using connected components over distinct records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from mailgauge.graph.components import connected_components
from mailgauge.operators.skew import salted_lookup_join
from mailgauge.workspace import materialize


def min_value_per_component(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and ``value``, with its connected component's minimum as ``least``."""
    joined_df = nodes_df.select("node", "value").join(
        connected_components(edges_df), "node", "left"
    )
    components_df = materialize(joined_df.withColumn("name", coalesce("name", "node")))
    min_values_df = components_df.groupBy("name").agg(F.min("value").alias("least"))
    return salted_lookup_join(components_df, min_values_df, "name", "node").drop("name")
