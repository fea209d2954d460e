"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One two",
    "one two THREE",
    "É É É É é é é é",
    "a\u00a0b\u2003c\x1cd\x85e f\x00g",
    "\ufeff日本語のテキスト 😀😀 👩\u200d👩\u200d👧 हिन्दी ٣٤٥",
    "it's  they'll\n\n  'd 'S <|endoftext|> 12,345.6  \n",
    "a b c a b c\r\n\n \na b c a b c\r\n \n#*$%&|<>",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate multiline text made of sentences of random pseudowords."""
    rng = random.Random(seed)
    syllables = "ta re mi on er an st ing the lo ver qui da é ß".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(word + sep for word, sep in zip(words, separators)).strip()


def make_edge_case_documents() -> list[tuple]:
    """Return the edge-case texts plus a duplicate row, duplicate ID, null IDs and a long text."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(120, 1)),
        (100, generate_text(120, 1)),
        (100, generate_text(120, 2)),
        (None, generate_text(120, 3)),
        (None, None),
        (-5, generate_text(60_000, 4)),
    ]


def arrow(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow(rows, ddl))


def write_tables(data_dir, **tables: pa.Table) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    names = [
        "row",
        "salt",
        "node",
        "key",
        "bucket",
        "count",
        "id_hash",
        "a.b c",
        *extra_names,
    ]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def compute_component_ids(ids: Sequence[int | None], adjacency) -> list[int | None]:
    """Return the minimum ID in each row's connected component, using breadth-first search."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            members = [start]
            for member in members:
                members += {
                    i for i, edge in enumerate(adjacency[member]) if edge
                } - set(members)
            non_null_ids = [
                ids[member] for member in members if ids[member] is not None
            ]
            component_ids |= dict.fromkeys(members, min(non_null_ids, default=None))
    return [component_ids[row] for row in range(len(ids))]


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
