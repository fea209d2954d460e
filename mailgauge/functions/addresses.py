"""Column expressions for extracting senders, recipients and address components."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
    transform,
    trim,
    when,
)

from mailgauge.functions.headers import BLANKS, ascii_lower, header_values

# Recipient headers, in the order their entries appear in the output.
RECIPIENT_HEADERS = ("to", "cc", "bcc", "newsgroups")

# Matches one address list entry: text up to a comma outside double quotes, within one header value.
# Possessive quantifiers prevent a regex stack overflow on long entries.
_LIST_ENTRY = r'(?:[^,"\n]++|"[^"\n]*+"?)++'


def split_addresses(address_lists: Column) -> Column:
    """Split an array of address lists into trimmed, non-empty entries, otherwise unmodified."""
    entries = regexp_extract_all(array_join(address_lists, "\n"), lit(_LIST_ENTRY), 0)
    return array_remove(transform(entries, lambda entry: btrim(entry, lit(BLANKS))), "")


def extract_sender(fields: Column) -> Column:
    """Return the first From entry, or null. Fall back to Sender only if From is absent."""
    from_values = header_values(fields, "from")
    address_lists = when(size(from_values) > 0, from_values).otherwise(
        header_values(fields, "sender")
    )
    return get(split_addresses(address_lists), 0)


def extract_recipients(fields: Column) -> Column:
    """Return the distinct entries of all recipient headers, keeping first occurrences."""
    address_lists = concat(*(header_values(fields, name) for name in RECIPIENT_HEADERS))
    return array_distinct(split_addresses(address_lists))


def distinct_entries(entries: Column | str) -> Column:
    """Deduplicate a string array and drop nulls, preserving order."""
    return array_except(entries, expr("array(CAST(NULL AS STRING))"))


def extract_domain(address: Column) -> Column:
    """Return the lowercased text after the last ``@`` without a trailing ``>``, or ``(none)``."""
    raw_domain = regexp_replace(substring_index(address, "@", -1), r">\z", "")
    return when(address.contains("@"), ascii_lower(raw_domain)).otherwise("(none)")


def bare_address(address: Column) -> Column:
    """Return the lowercased address without its display name and angle brackets."""
    bracketed = substring_index(substring_index(address, "<", -1), ">", 1)
    return lower(trim(when(bracketed.contains("@"), bracketed).otherwise(address)))
