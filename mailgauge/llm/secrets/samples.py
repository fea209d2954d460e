"""Generate labelled training samples for an unlabelled corpus.

Negative samples are identifiers built from common source code words and from the corpus's own
words, so that its languages are not scored as random. Positive samples are hash digests in common
key encodings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    date_add,
    date_format,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

# Words commonly found in identifiers, paths and config keys.
_CODE_WORDS = """
    abstract access account adapter add address admin all allow api application array async
    attribute auth backup base batch block body buffer build by cache callback change check class
    client close column command config connection content context control copy count create current
    customer data database date debug default delete directory display document download element
    enable engine entry error event example exception execute export factory field file filter find
    format frame from function get group handler header helper http image import index info input
    instance interface invalid item java job json key label layout length level library limit link
    list load local lock login manager map max memory message method model module name network new
    next node number object of option order output package page parse password path payment policy
    process product profile project property provider public query queue range read record release
    remove report request resource response result retry row run schema search security server
    service session set settings size source start state status storage stream string support system
    table task test text thread time timeout to token type update upload url user utils validate
    value version view window with worker write
""".split()

_PHRASE = (
    r"(?<![A-Za-z])(?:[A-Za-z]{2,24}[^A-Za-z0-9]{1,3}){2}[A-Za-z]{2,24}(?![A-Za-z0-9])"
)
_PHRASES_PER_DOCUMENT = 8
_N_GENERATED = 4000


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 1000, seed: int = 0
) -> DataFrame:
    """Build (``token``, ``is_random``) training rows from at most ``max_documents`` documents.

    Seeded hashes are used to sample the documents, and a few phrases from anywhere in each one.
    """

    def with_sort_key(phrase: Column) -> Column:
        return struct(xxhash64(lit(seed), phrase), phrase.alias("phrase"))

    def sample_code_word(position: int) -> Column:
        index = pmod(xxhash64(lit(seed), lit(position), "id"), lit(len(_CODE_WORDS)))
        return split(lit(" ".join(_CODE_WORDS)), " ")[index.cast("int")]

    phrases = sort_array(
        transform(regexp_extract_all("text", lit(_PHRASE), 0), with_sort_key)
    )
    corpus_phrases = _sample_texts(docs, max_documents, seed).select(
        explode(F.slice(phrases, 1, _PHRASES_PER_DOCUMENT)["phrase"]).alias("phrase")
    )
    sample_ids = docs.sparkSession.range(_N_GENERATED)
    code_phrases = sample_ids.select(concat_ws(" ", *map(sample_code_word, range(3))))
    identifiers = corpus_phrases.union(code_phrases).select(
        explode(_generate_identifiers(col("phrase"))).alias("token"),
        lit(False).alias("is_random"),
    )
    digest = sha2(concat_ws(":", lit(seed), "id"), 256)
    return identifiers.union(
        sample_ids.select(explode(_generate_keys(digest)), lit(True))
    )


def _sample_texts(docs: DataFrame, n_texts: int, seed: int) -> DataFrame:
    """Sample distinct texts by smallest hash. Only the hashes are sorted, as texts are large."""
    hashed = docs.select(xxhash64(lit(seed), "text").alias("draw"), "text")
    sampled_hashes = hashed.select("draw").distinct().orderBy("draw").limit(n_texts)
    return hashed.join(broadcast(sampled_hashes), "draw").distinct()


def _generate_identifiers(phrase: Column) -> Column:
    """Format the phrase in common identifier and path styles, some with a number or date."""
    snake = lower(regexp_replace(phrase, "[^A-Za-z]+", "_"))
    camel = replace(initcap(translate(snake, "_", " ")), lit(" "))
    number = pmod(xxhash64(phrase), lit(2100))
    date = date_format(date_add(lit("2020-01-01"), number.cast("int")), "yyyy-MM-dd")
    return array(
        snake,
        upper(snake),
        camel,
        concat(camel, (number % 65).cast("string")),
        concat_ws("_", snake, number),
        concat_ws("-", translate(snake, "_", "-"), date),
        concat_ws("/", number, translate(snake, "_", "/"), camel),
    )


def _generate_keys(hex_digest: Column) -> Column:
    """Encode the digest as hex, standard and URL-safe Base64, and alphanumeric strings."""
    base64 = F.base64(unhex(hex_digest))
    base62 = translate(base64, "+/=", "")
    return array(
        substring(hex_digest, 1, 32),
        upper(substring(hex_digest, 33, 32)),
        base64,
        translate(base64, "+/=", "-_"),
        base62,
        upper(base62),
        lower(base62),
    )
