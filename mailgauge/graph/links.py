"""The contact graph: two addresses share an edge if each has sent mail to the other."""

from pyspark.sql import DataFrame

from mailgauge.operators.traffic import pair_traffic


def reciprocal_edges(messages: DataFrame) -> DataFrame:
    """Return one row per reciprocal edge, with ``address_a`` less than ``address_b``."""
    mutual = pair_traffic(messages).filter("n_a_to_b > 0 AND n_b_to_a > 0")
    return mutual.select("address_a", "address_b")
