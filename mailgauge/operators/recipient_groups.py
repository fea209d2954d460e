"""Informal mailing lists: pairs and triples of people who are often addressed together.

Shuffling all subsets of every recipient list would blow up on the few very long lists. Instead:

1. Addresses get IDs in ascending frequency order, and a group is keyed by its rarest member, the
   ``owner``. A list yields one row per owner, with the suffix of later member IDs as ``tail``.
2. Each owner's task generates and counts its pairs, and emits only those that may be frequent.
3. When it is cheaper, an owner skips its longest lists, totaling fewer messages than the threshold.
   A frequent pair cannot occur in those alone, so only partners seen elsewhere are looked up there.
4. Suffixes are pruned to the owner's frequent partners, and its task counts the triples and
   resolves their addresses. This avoids shuffling triples, even the frequent ones.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    arrays_zip,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from mailgauge.operators import audience
from mailgauge.operators.counts import count_by
from mailgauge.operators.ordering import first_per_group, number_rows
from mailgauge.operators.skew import CrowdedKeys, skew_join, salted_lookup_join
from mailgauge.session import get_shuffle_partitions
from mailgauge.workspace import materialize, cleanup_intermediate_tables

# Lists up to this length are cheap to expand into pairs, and are never skipped.
_SHORT_LIST_SIZE = 12

# Approximate cost of looking up one partner in one skipped list, measured in suffix elements.
LOOKUP_COST = 8

# Long lists are split into chunks (lanes), each pairing this many members with all later ones.
MEMBERS_PER_LANE = 64

# Target number of pairs or triples per task, so that the aggregation fits in memory.
_GROUPS_PER_TASK = 2_000_000


@cleanup_intermediate_tables
def frequent_recipient_groups(messages: DataFrame, min_messages: int = 10) -> DataFrame:
    """Find recipient pairs and triples that co-occur in at least ``min_messages`` messages."""
    addresses, memberships = _frequent_addresses_and_memberships(messages, min_messages)
    hot_keys = CrowdedKeys.of(memberships, ["owner"])
    suffixes = _build_suffixes(memberships)

    candidates = materialize(_find_candidate_pairs(suffixes, hot_keys, min_messages))
    lookups = hot_keys.join(
        memberships.filter("NOT is_kept"), candidates.drop("n"), "list_id"
    )
    partners = memberships.select("list_id", col("owner").alias("partner"))
    skipped_pairs = materialize(lookups.join(partners, partners.columns, "left_semi"))
    partial_counts = candidates.unionByName(skipped_pairs.select(*candidates.columns))
    pairs = _sum_counts(partial_counts, "owner", "partner").filter(
        col("n") >= min_messages
    )
    adjacency = materialize(_build_adjacency_lists(materialize(pairs), addresses))

    skipped = skipped_pairs.groupBy("list_id", "n", "owner").agg(
        collect_list("partner").alias("tail")
    )
    pruned = materialize(
        _prune_suffixes(
            suffixes.drop("n_skipped").unionByName(skipped), adjacency, hot_keys
        )
    )
    named_pairs = adjacency.select("address", inline(arrays_zip("names", "counts")))
    groups = _frequent_triples(pruned, adjacency, hot_keys, min_messages).unionByName(
        named_pairs.toDF("address", "partner", "n"), allowMissingColumns=True
    )
    sorted_members = sort_array(array("address", "partner", "third"))
    n_nulls = isnull("third").cast("int")
    return groups.select(
        *(
            get(sorted_members, n_nulls + index).alias(f"address_{index + 1}")
            for index in range(3)
        ),
        col("n").alias("n_messages"),
    )


def _frequent_addresses_and_memberships(
    messages: DataFrame, min_messages: int
) -> tuple[DataFrame, DataFrame]:
    """Return frequent addresses with IDs, and their memberships in lists used by ``n`` messages."""
    members = sort_array(audience.recipients()).alias("members")
    lists = count_by(audience.filter_broadcasts(messages), members)
    memberships = materialize(
        lists.withColumn("list_id", monotonically_increasing_id()).select(
            "list_id",
            "n",
            greatest(size("members"), lit(_SHORT_LIST_SIZE)).alias("length"),
            explode("members").alias("address"),
        )
    )
    addresses = number_rows(
        _skip_limits(memberships, min_messages), ["n_total", "address"], "owner"
    )
    is_kept = (col("length") <= col("longest_kept")).alias("is_kept")
    memberships = skew_join(
        memberships, addresses.hint("shuffle_hash"), "address", "list_id"
    )
    memberships = materialize(
        memberships.select("list_id", "n", "owner", "n_skipped", is_kept)
    )
    return addresses.select("owner", "address"), memberships


def _skip_limits(memberships: DataFrame, min_messages: int) -> DataFrame:
    """Return each frequent address's cheapest list length cutoff and skipped message count."""
    by_address = Window.partitionBy("address")
    longest_first = by_address.orderBy(desc("longest_kept"))
    n_members = col("n_lists") * col("longest_kept")
    members_kept = (
        F.sum(n_members).over(by_address)
        - F.sum(n_members).over(longest_first)
        + n_members
    )
    lists_skipped = F.sum("n_lists").over(longest_first) - col("n_lists")
    cutoffs = (
        memberships.groupBy("address", col("length").alias("longest_kept"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_lists"))
        .select(
            "address",
            "longest_kept",
            (F.sum("n").over(longest_first) - col("n")).alias("n_skipped"),
            F.sum("n").over(by_address).alias("n_total"),
            (members_kept * (1 + LOOKUP_COST * lists_skipped)).alias("cost"),
        )
        .filter((col("n_skipped") < min_messages) & (col("n_total") >= min_messages))
    )
    return first_per_group(cutoffs, ["address"], ["cost", "n_skipped"]).drop("cost")


def _build_suffixes(memberships: DataFrame) -> DataFrame:
    """Return the later members as ``tail``, for each list and each ``owner`` that keeps it."""
    members = sort_array(collect_list(struct("owner", "n_skipped", "is_kept")))
    lists = (
        memberships.groupBy("list_id", "n")
        .agg(members.alias("members"))
        .filter("size(members) > 1")
    )
    length = size("members")
    chunks = materialize(
        lists.withColumn(
            "lane", explode(sequence(lit(1), length, lit(MEMBERS_PER_LANE)))
        )
        .withColumn("owners", F.slice("members", "lane", MEMBERS_PER_LANE))
        .withColumn("members", F.slice("members.owner", "lane", length))
        .repartition(
            get_shuffle_partitions(memberships.sparkSession), "list_id", "lane"
        )
    )
    suffix = F.slice("members", col("place") + 2, length).alias("tail")
    return (
        chunks.select(
            "list_id", "n", "members", posexplode("owners").alias("place", "seat")
        )
        .filter(col("seat.is_kept") & (col("place") + 1 < length))
        .select("list_id", "n", "seat.owner", "seat.n_skipped", suffix)
    )


def _find_candidate_pairs(
    suffixes: DataFrame, hot_keys: CrowdedKeys, min_messages: int
) -> DataFrame:
    """Return a superset of the frequent pairs, with ``n`` counting messages in kept lists only."""

    def count_candidates(subset: DataFrame) -> DataFrame:
        pairs = subset.withColumn("partner", explode("tail"))
        counts = _sum_counts(pairs, "owner", "partner", "n_skipped")
        return counts.filter(col("n") + col("n_skipped") >= min_messages).drop(
            "n_skipped"
        )

    regular, skewed = _count_per_owner(
        suffixes,
        hot_keys,
        _estimate_task_count(suffixes, size("tail")),
        count_candidates,
    )
    return regular if skewed is None else regular.unionByName(skewed)


def _build_adjacency_lists(pairs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each owner's ``address`` and frequent ``partners``, with ``names`` and ``counts``."""
    addresses = addresses.hint("shuffle_hash")
    return (
        skew_join(pairs, addresses.toDF("partner", "name"), "partner", "owner")
        .groupBy("owner")
        .agg(sort_array(collect_list(struct("partner", "name", "n"))).alias("circle"))
        .join(addresses, "owner")
        .select("owner", "address", "circle.partner", "circle.name", "circle.n")
        .toDF("owner", "address", "partners", "names", "counts")
    )


def _prune_suffixes(
    suffixes: DataFrame, adjacency: DataFrame, hot_keys: CrowdedKeys
) -> DataFrame:
    """Prune suffixes to frequent partners, encoded as positions in the owner's adjacency list."""
    partners = adjacency.filter("size(partners) > 1").select("owner", "partners")
    joined = hot_keys.join(
        suffixes.filter("size(tail) > 1"), partners.hint("shuffle_hash"), "list_id"
    )
    positions = transform(
        "tail", lambda member: array_position("partners", member).cast("int")
    )
    return (
        joined.withColumn("tail", array_intersect("tail", "partners"))
        .filter("size(tail) > 1")
        .select("list_id", "n", "owner", sort_array(positions).alias("tail"))
    )


def _frequent_triples(
    suffixes: DataFrame, adjacency: DataFrame, hot_keys: CrowdedKeys, min_messages: int
) -> DataFrame:
    """Count the frequent (``address``, ``partner``, ``third``) triples in pruned suffixes."""
    length = size("tail")

    def count_triples(subset: DataFrame) -> DataFrame:
        pairs = subset.select("*", posexplode("tail").alias("place", "partner"))
        candidates = pairs.withColumn(
            "third", explode(F.slice("tail", col("place") + 2, length))
        )
        return _sum_counts(candidates, "owner", "partner", "third").filter(
            col("n") >= min_messages
        )

    n_tasks = _estimate_task_count(suffixes, length / 2 * length)
    regular, skewed = _count_per_owner(suffixes, hot_keys, n_tasks, count_triples)
    names = adjacency.select("owner", "address", "names")
    name_cols = [
        element_at("names", col(member)).alias(member)
        for member in ("partner", "third")
    ]
    triples = regular.join(
        names.repartition(n_tasks, "owner").hint("shuffle_hash"), "owner"
    )
    triples = triples.select("address", *name_cols, "n")
    if skewed is None:
        return triples
    skewed_triples = salted_lookup_join(
        materialize(skewed), names, "owner", "partner", "inner"
    )
    return triples.unionByName(skewed_triples.select("address", *name_cols, "n"))


def _count_per_owner(
    suffixes: DataFrame,
    hot_keys: CrowdedKeys,
    n_tasks: int,
    count: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame | None]:
    """Apply ``count`` to each regular owner in one task, and to any skewed owner across many."""
    regular, skewed = hot_keys.split(suffixes)
    skewed_counts = (
        None
        if skewed is None
        else count(skewed.repartition(n_tasks, "list_id", "owner"))
    )
    return count(regular.repartition(n_tasks, "owner")), skewed_counts


def _estimate_task_count(suffixes: DataFrame, n_groups: Column) -> int:
    """Estimate tasks from the number of generated groups, which input size does not reflect."""
    total = suffixes.agg(F.sum(n_groups)).first()[0] or 0
    return max(
        get_shuffle_partitions(suffixes.sparkSession), int(total // _GROUPS_PER_TASK)
    )


def _sum_counts(partial_counts: DataFrame, *group: str) -> DataFrame:
    return partial_counts.groupBy(*group).agg(F.sum("n").alias("n"))
