"""Detect secrets using known regex patterns and a randomness score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from mailgauge.functions.arrays import let
from mailgauge.llm.secrets.markov import RandomnessModel
from mailgauge.llm.secrets.spans import SecretPattern, mask_spans

KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Candidate tokens for the model to score. "=" only matches as trailing padding, so that
# name=value is not treated as a single token.
_CANDIDATE = SecretPattern("random", "[A-Za-z0-9+/_-]{16,}={0,2}")

MIN_SCORE = 8.0


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = MIN_SCORE,
    whole: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``secret_spans`` of each ``text``, without a shuffle."""
    return docs.withColumn(
        "secrets", secret_spans(col("text"), model, min_score, whole)
    )


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = MIN_SCORE,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``. Nulls and texts without secrets are unchanged."""
    text = col("text")
    spans = secret_spans(text, model, min_score)
    return docs.withColumn(
        "text", let(spans, lambda matches: mask_spans(text, matches, mask))
    )


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_score: float = MIN_SCORE,
    whole: bool = False,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``) spans, sorted by start and then by kind.

    Offsets are in code points. Every match of ``KNOWN_PATTERNS`` is included, so spans may overlap.
    The ``random`` kind sorts last. It marks tokens of 16 or more characters that contain a letter,
    score at least ``min_score`` and do not duplicate a known match. Null or empty text has no spans.

    An assignment's span covers only its value, or starts at the keyword if ``whole`` is set.
    """
    text = coalesce(text, lit(""))

    def is_random(span: Column) -> Column:
        return span["value"].rlike("[A-Za-z]") & (
            model.score(span["value"]) >= min_score
        )

    matches = [pattern.matches(text) for pattern in KNOWN_PATTERNS]
    matches.append(F.filter(_CANDIDATE.matches(text), is_random))
    ranked = concat(
        *(_with_pattern_rank(spans, rank) for rank, spans in enumerate(matches))
    )
    spans = let(sort_array(ranked), _deduplicate_spans)
    if whole:
        spans = transform(
            spans, lambda span: span.withField("start", span["match_start"])
        )
    return _sort_by_start_and_kind(spans)


def _with_pattern_rank(spans: Column, rank: int) -> Column:
    def with_rank(span: Column) -> Column:
        ranked = span.dropFields("value", "match_start").withField("rank", lit(rank))
        return ranked.withField("match_start", span["match_start"])

    return transform(spans, with_rank)


def _deduplicate_spans(spans: Column) -> Column:
    """Drop ``random`` spans that have the same offsets as a known pattern match.

    The input must be sorted by start, end and rank, so that a duplicate directly follows its match.
    """

    def should_keep(span: Column, i: Column) -> Column:
        previous = get(spans, i - 1)
        is_duplicate = previous["start"].eqNullSafe(span["start"]) & previous[
            "end"
        ].eqNullSafe(span["end"])
        return (span["rank"] < len(KNOWN_PATTERNS)) | ~is_duplicate

    return F.filter(spans, should_keep)


def _sort_by_start_and_kind(spans: Column) -> Column:
    kinds = lit([pattern.kind for pattern in (*KNOWN_PATTERNS, _CANDIDATE)])

    def select_fields(span: Column, *names: str) -> list[Column]:
        return [span[name].alias(name) for name in names]

    keyed = transform(
        spans, lambda span: struct(*select_fields(span, "start", "rank", "end"))
    )
    ordered = sort_array(keyed)
    return transform(
        ordered,
        lambda s: struct(
            kinds[s["rank"]].alias("kind"), *select_fields(s, "start", "end")
        ),
    )
