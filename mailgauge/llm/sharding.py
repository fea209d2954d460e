"""Build shuffled training shards with a two-pass external shuffle, using only built-in functions.

The first pass distributes rows uniformly into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform permutation of the
table (Rao, 1961; Sandelius, 1962), which is then split into equal-sized shards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    raise_error,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mailgauge.functions.arrays import let
from mailgauge.llm.rows import unnest_columns
from mailgauge.llm.scatter import assign_buckets
from mailgauge.session import use_default_settings
from mailgauge.workspace import cleanup_intermediate_tables

BUCKET_BYTES = 16 << 20

# In a shuffle of n items, no item is displaced more than about e * ln(n) times. For a million items
# the probability of hitting this limit is below 1e-30, and it raises an error instead of losing rows.
_MAX_DISPLACEMENTS = 96

_BUCKETS_PER_BAND = 4096

# Sort-based aggregation buffers one bucket per task at a time; hash aggregation buffers up to 128.
SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def assign_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. The result depends only on the arguments and the row
    values, which may be null or duplicated. If there are fewer rows than shards, some shards are
    empty. At 0.5 TB and above, each task processes several buckets, so evaluate the result with
    ``SORT_AGGREGATE_CONF`` applied, as ``write_shards`` always does.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    bucketed = assign_buckets(rows, seed, bucket_bytes)
    # Union in each bucket's offset as an extra row, since a join would shuffle the data again.
    offsets = _bucket_offsets(bucketed.bucket_sizes)
    grouped = bucketed.deal(
        bucketed.rows.unionByName(offsets, allowMissingColumns=True)
    )
    member = when(col("draw").isNotNull(), struct("draw", "row"))
    buckets = grouped.agg(
        F.max("first_position").alias("first_position"),
        collect_list(member).alias("members"),
    )
    shuffled = let(col("members"), lambda members: _shuffle_bucket(members, seed))
    exploded = buckets.select(
        "first_position", posexplode(shuffled).alias("place", "row")
    )

    position = col("first_position") + col("place")
    n_rows = max(1, bucketed.n_rows)
    shard = _int_div(position * n_shards, n_rows)
    shard_start = _int_div(shard * n_rows + n_shards - 1, n_shards)
    return unnest_columns(
        exploded, shard=shard.cast("int"), slot=position - shard_start
    )


@cleanup_intermediate_tables
def write_shards(
    rows: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, and read it back.

    Each file holds consecutive slots in order. Fails without overwriting if ``path`` exists.
    """
    sharded = assign_shards(rows, n_shards, seed, bucket_bytes)
    writer = sharded.sortWithinPartitions("shard", "slot").write.mode("errorifexists")
    with use_default_settings(rows.sparkSession, SORT_AGGREGATE_CONF):
        writer.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(targets: Column) -> Column:
    """Permute the items 0 to n - 1 by swapping positions i and ``targets[i]`` <= i at each step i.

    Spark arrays are immutable, and copying on every swap would be quadratic, so each item's
    position is traced instead. Its own step moves it to its target, and whenever a later step
    targets its current position, it moves to that step's index.
    """

    def find_final_position(item: Column, next_swaps: Column) -> Column:
        def get_next(pos: Column) -> Column:
            return next_swaps[2 * pos + 1]

        def check_converged(pos: Column) -> Column:
            return when(get_next(pos).isNull(), pos).otherwise(
                raise_error("try a new seed")
            )

        iterations = sequence(lit(1), lit(_MAX_DISPLACEMENTS))
        displaced_pos = aggregate(
            iterations,
            next_swaps[2 * item],
            lambda pos, _: coalesce(get_next(pos), pos),
            check_converged,
        )
        return coalesce(displaced_pos, targets[item])

    return let(
        _next_swap_steps(targets),
        lambda steps: _argsort(
            transform(targets, lambda _, item: find_final_position(item, steps))
        ),
    )


def _next_swap_steps(targets: Column) -> Column:
    """For each step ``i``, find the next steps that access its two swapped positions.

    Index ``2i`` holds the next step to access ``targets[i]``, and ``2i + 1`` the next to access ``i``.
    """
    accesses = flatten(transform(targets, lambda target, step: array(target, step)))

    def find_next_steps(positions: Column, order: Column) -> Column:
        def find_next_step(access: Column, rank: Column) -> Column:
            next_access = get(order, rank + 1)
            step = when(
                positions[next_access] == positions[access], shiftright(next_access, 1)
            )
            return struct(access.alias("touch"), step.alias("step"))

        return sort_array(transform(order, find_next_step))["step"]

    return let(
        accesses,
        lambda positions: let(
            _argsort(positions), lambda order: find_next_steps(positions, order)
        ),
    )


def _argsort(values: Column) -> Column:
    """Return the indices that stably sort an array."""
    pairs = transform(
        values, lambda value, i: struct(value.alias("value"), i.alias("index"))
    )
    return sort_array(pairs)["index"]


def _shuffle_bucket(members: Column, seed: int) -> Column:
    """Shuffle a bucket's rows, sorting by ``draw`` first as the input order is nondeterministic."""

    def get_swap_target(_: Column, step: Column) -> Column:
        return pmod(xxhash64(lit(seed), "bucket", step), step + 1).cast("int")

    permutation = let(transform(members, get_swap_target), fisher_yates)
    return let(
        _argsort(members["draw"]),
        lambda order: transform(permutation, lambda i: members[order[i]]["row"]),
    )


def _bucket_offsets(bucket_sizes: DataFrame) -> DataFrame:
    """Compute each bucket's row offset with prefix sums within and across bands of buckets."""
    banded = bucket_sizes.withColumn("band", _int_div(col("bucket"), _BUCKETS_PER_BAND))
    band_sizes = banded.groupBy("band").agg(F.sum("n").alias("n"))
    band_offset = F.sum("n").over(Window.orderBy("band")) - col("n")
    offset_in_band = F.sum("n").over(
        Window.partitionBy("band").orderBy("bucket")
    ) - col("n")
    return banded.join(
        band_sizes.select("band", band_offset.alias("before")), "band"
    ).select("bucket", (col("before") + offset_in_band).alias("first_position"))


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
