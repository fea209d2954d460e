"""Entity resolution for email addresses that belong to the same person.

Three rules are applied in order. Each joins on a derived key, which avoids pairwise similarity
comparisons:

``spelling``
    Matches the same mailbox with different casing or a display name.
``short_form``
    Matches ``jdoe`` to ``jane.doe`` in the same domain if that is the only candidate full form, or
    if the display name that ``jdoe`` sends under identifies exactly one of several candidates.
``second_address``
    Matches ``jane.doe`` in another domain to the highest-volume ``jane.doe`` if most of its mail is
    with shared contacts. People with the same name but different contacts, and role addresses like
    ``info``, are not merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    split,
    stack,
    substring_index,
    trim,
    when,
)

from mailgauge.functions.addresses import bare_address, extract_sender
from mailgauge.functions.headers import first_header_value, header_fields
from mailgauge.operators import audience
from mailgauge.operators.counts import count_by, flow_counts
from mailgauge.operators.ordering import first_per_group
from mailgauge.operators.skew import skew_join
from mailgauge.workspace import materialize, cleanup_intermediate_tables

# Capture groups: the first initial, and the surname with the domain.
_FULL_ADDRESS_PATTERN = r"\A(\p{L})[\p{L}'-]+\.([\p{L}'-]+@[^@]+)\z"


@cleanup_intermediate_tables
def resolve_aliases(
    messages: DataFrame, raw: DataFrame, min_familiar: float = 0.5
) -> DataFrame:
    """Map each ``address`` in the messages to a ``person``, recording the rule in ``matched_by``.

    A person is identified by their highest-volume mailbox. Sender display names come from ``raw``.
    """
    address_pairs = stack(lit(2), "sender", "recipient", "recipient", "sender")
    contact_counts = materialize(
        flow_counts(messages)
        .select(address_pairs.alias("address", "contact"), "n")
        .filter(isnotnull("address"))
        .withColumn("mailbox", bare_address(col("address")))
        .withColumn("contact", bare_address(col("contact")))
    )
    address_counts = materialize(
        contact_counts.groupBy("address", "mailbox").agg(F.sum("n").alias("n"))
    )
    full_forms = materialize(
        address_counts.filter(col("mailbox").rlike(_FULL_ADDRESS_PATTERN))
        .groupBy("mailbox")
        .agg(F.sum("n").alias("n"))
    )
    matched_by = (
        when(isnotnull("main_mailbox"), "second_address")
        .when(col("full_form") != col("mailbox"), "short_form")
        .when(col("mailbox") != col("address"), "spelling")
        .otherwise("itself")
    )
    return (
        address_counts.join(_match_short_forms(full_forms, raw), "mailbox", "left")
        .withColumn("full_form", coalesce("full_form", "mailbox"))
        .join(
            _match_secondary_addresses(full_forms, contact_counts, min_familiar),
            "full_form",
            "left",
        )
        .select(
            "address",
            coalesce("main_mailbox", "full_form").alias("person"),
            matched_by.alias("matched_by"),
        )
    )


def person_totals(
    messages: DataFrame, aliases: DataFrame, *group_cols: str
) -> DataFrame:
    """Count the messages each ``person`` sent and received across all their addresses.

    A message that lists several aliases of one person counts once.
    """
    # Only multi-recipient messages can list a person twice, so pre-aggregate the rest before joining.
    broadcast_filename = when(audience.is_broadcast(), col("filename")).alias(
        "broadcast"
    )
    dedup_key = when(~col("is_sender"), col("broadcast")).alias("listed_in")
    participants = audience.explode_participants(
        messages, broadcast_filename, *group_cols
    )
    n_messages = when(isnull("listed_in"), col("n")).otherwise(1)
    address_counts = materialize(
        count_by(participants, "address", *group_cols, "is_sender", dedup_key)
    )
    return (
        skew_join(address_counts, aliases, "address", "listed_in")
        .groupBy("person", *group_cols, "is_sender", "listed_in")
        .agg(F.sum("n").alias("n"))
        .groupBy("person", *group_cols)
        .agg(
            F.sum(when(col("is_sender"), n_messages).otherwise(0)).alias(
                "person_n_sent"
            ),
            F.sum(when(col("is_sender"), 0).otherwise(n_messages)).alias(
                "person_n_received"
            ),
        )
    )


def daily_counts_by_person(messages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count messages received per ``person`` and ``sent_day`` as ``n``."""
    totals = person_totals(messages, aliases, "sent_day")
    return totals.select(
        "person", "sent_day", col("person_n_received").alias("n")
    ).filter("n > 0")


def _match_short_forms(full_forms: DataFrame, raw: DataFrame) -> DataFrame:
    """Map each short ``mailbox`` to its ``full_form``, or to null if the match is ambiguous."""
    candidates = full_forms.select(
        regexp_replace("mailbox", _FULL_ADDRESS_PATTERN, "$1$2").alias("mailbox"),
        col("mailbox").alias("full_form"),
    )
    display_name_match = when(col("signed"), col("full_form"))
    return (
        candidates.join(_infer_full_forms(raw), candidates.columns, "left")
        .groupBy("mailbox")
        .agg(
            coalesce(
                _single_value_or_null(col("full_form")),
                _single_value_or_null(display_name_match),
            ).alias("full_form")
        )
    )


def _infer_full_forms(raw: DataFrame) -> DataFrame:
    """Infer full-form addresses from each sender's ``X-From`` display name."""
    fields = col("fields")
    sender_headers = header_fields(col("raw_text"), "from", "sender", "x-from")
    sender_names = raw.select(sender_headers.alias("fields")).select(
        bare_address(extract_sender(fields)).alias("mailbox"),
        split(lower(trim(first_header_value(fields, "x-from"))), r"\s+").alias("names"),
    )
    full_form = concat_ws(
        "@", array_join("names", "."), substring_index("mailbox", "@", -1)
    )
    inferred_forms = sender_names.select(
        "mailbox", full_form.alias("full_form"), lit(True).alias("signed")
    )
    return materialize(inferred_forms.distinct())


def _match_secondary_addresses(
    full_forms: DataFrame, contact_counts: DataFrame, min_familiar: float
) -> DataFrame:
    """Map each secondary ``full_form`` address to its ``main_mailbox`` based on contact overlap."""
    named_mailboxes = full_forms.withColumn("name", substring_index("mailbox", "@", 1))
    top_mailboxes = first_per_group(named_mailboxes, ["name"], [desc("n"), "mailbox"])
    candidates = materialize(
        named_mailboxes.join(
            top_mailboxes.select("name", col("mailbox").alias("main_mailbox")), "name"
        )
        .filter(col("mailbox") != col("main_mailbox"))
        .select("mailbox", "main_mailbox")
    )
    main_mailboxes = candidates.select(col("main_mailbox").alias("mailbox"))
    main_contacts = contact_counts.join(main_mailboxes, "mailbox", "left_semi").select(
        "mailbox", "contact", lit(1)
    )
    known_contacts = materialize(
        main_contacts.toDF("main_mailbox", "contact", "known")
    ).distinct()
    return (
        skew_join(contact_counts, candidates, "mailbox", "contact")
        .join(known_contacts, ["main_mailbox", "contact"], "left")
        .groupBy(col("mailbox").alias("full_form"), "main_mailbox")
        .agg((F.sum(col("n") * col("known")) / F.sum("n")).alias("familiar"))
        .filter(col("familiar") >= min_familiar)
        .drop("familiar")
    )


def _single_value_or_null(value: Column) -> Column:
    return when(count(value) == 1, F.min(value))
