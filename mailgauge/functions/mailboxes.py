"""Parse full RFC 5322 address lists, including groups, comments, routes and malformed entries."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from mailgauge.functions.arrays import let, prefix_scan

# Entries with comments nested deeper than this are treated as malformed.
_MAX_COMMENT_DEPTH = 6

# Lexical tokens. A closing quote immediately followed by a word is treated as an opening quote.
# Possessive quantifiers prevent a regex stack overflow on long tokens.
_ATOM_CHAR = r'[^\x00-\x20()<>\[\]:;@\\,."]'
_ATOM = f"{_ATOM_CHAR}++"
_QUOTED = rf'"(?:[^"\\]++|\\.)*+"(?!{_ATOM_CHAR})'
_LITERAL = r"\[[^\[\]]*+\]"
_COMMENT = reduce(
    lambda inner, _: rf"\((?:[^()\\]++|\\.|{inner})*+\)",
    range(_MAX_COMMENT_DEPTH),
    "(?!)",
)
_SPACE = rf"(?:\s++|{_COMMENT})*+"

_PHRASE = rf"(?:{_ATOM}|{_QUOTED}|{_COMMENT}|[\s.]++)*+"
_WORD = f"{_SPACE}(?:{_ATOM}|{_QUOTED}){_SPACE}"
_DOMAIN = rf"@{_SPACE}(?:{_LITERAL}|{_ATOM}(?:{_SPACE}\.{_SPACE}{_ATOM})*+){_SPACE}"
_ADDRESS = rf"{_WORD}(?:\.{_WORD})*+{_DOMAIN}"
_ROUTE = rf"(?:{_SPACE}(?:,|{_DOMAIN}))++:"

# Matches one list item. Captures a display name and address, or a bare address, plus any invalid
# trailing character; a group start or end marker; or the rest of a malformed entry after any valid
# name. An unterminated quote ends where its address begins.
_ITEM = (
    rf"(?s)(?:({_PHRASE})<(?:{_ROUTE})?({_ADDRESS})>{_SPACE}|({_ADDRESS}))(?=([^,;]?))"
    rf"|({_PHRASE}:|;)"
    rf'|(?=[^,])(?:{_PHRASE}(?![^<,;])|\s*+"[^"<@]*+(?=<))?+([^,;]*+)'
)
_ITEM_PARTS = (
    "name",
    "named_address",
    "bare_address",
    "excess",
    "group_mark",
    "debris",
)

_PLAIN_ADDRESS = rf"{_ATOM}(?:\.{_ATOM})*+@{_ATOM}(?:\.{_ATOM})*+"
_PLAIN_LIST = rf"\A[\s,]*+(?:{_PLAIN_ADDRESS}\s*+(?:,[\s,]*+|\z))*+\z"

# Skip complete comments and quoted names, since they may contain unrelated addresses.
_FALLBACK_ADDRESS = rf"(?s)(?<!{_ATOM_CHAR}|[.@])({_ADDRESS})|{_COMMENT}|{_QUOTED}"


def parse_mailboxes(address_list: Column) -> Column:
    """Parse an address list into ``array<struct<group_name, display_name, address, salvaged>>``.

    An empty group yields one entry with a null address, and an unterminated group extends to the
    next group. Addresses recovered from malformed entries are flagged as ``salvaged``; surrounding
    entries and groups are parsed normally. Names are unquoted, but not decoded.
    """
    null_string = lit(None).cast("string")
    plain_mailboxes = transform(
        regexp_extract_all(address_list, lit(r"[^\s,]+"), 0),
        lambda address: _build_mailbox(null_string, null_string, address, lit(False)),
    )
    captures = (
        regexp_extract_all(address_list, lit(_ITEM), index).alias(field_name)
        for index, field_name in enumerate(_ITEM_PARTS, 1)
    )
    items = F.filter(
        transform(arrays_zip(*captures), _parse_item),
        lambda item: item["group"].isNotNull() | (size(item["addresses"]) > 0),
    )
    return when(address_list.rlike(_PLAIN_LIST), plain_mailboxes).otherwise(
        let(items, _assign_groups)
    )


def _parse_item(item: Column) -> Column:
    """Parse an item's name, addresses and the ``group`` it opens (empty if it closes a group)."""
    valid_addresses = array(item["named_address"], item["bare_address"])
    salvaged_addresses = regexp_extract_all(item["debris"], lit(_FALLBACK_ADDRESS), 1)
    addresses = transform(
        array_remove(concat(valid_addresses, salvaged_addresses), ""),
        _strip_comments_and_whitespace,
    )
    group_marker = item["group_mark"]
    return struct(
        _normalize_display_name(item["name"]).alias("name"),
        addresses.alias("addresses"),
        (concat(item["excess"], item["debris"]) != "").alias("salvaged"),
        when(
            group_marker != "",
            _normalize_display_name(left(group_marker, length(group_marker) - 1)),
        ).alias("group"),
    )


def _assign_groups(items: Column) -> Column:
    def build_entries(group_name: Column, index: Column) -> Column:
        item = items[index]
        next_item = get(items, index + 1)
        at_group_end = next_item.isNull() | next_item["group"].isNotNull()
        is_empty_group = (item["group"] != "") & at_group_end
        addresses = when(is_empty_group, array(lit(None))).otherwise(item["addresses"])
        names = [when(name != "", name) for name in (group_name, item["name"])]
        return transform(
            addresses, lambda address: _build_mailbox(*names, address, item["salvaged"])
        )

    group_names = prefix_scan(
        items["group"], lambda previous, current: coalesce(current, previous)
    )
    return flatten(transform(group_names, build_entries))


def _build_mailbox(
    group_name: Column, display_name: Column, address: Column, salvaged: Column
) -> Column:
    return struct(
        group_name.alias("group_name"),
        display_name.alias("display_name"),
        address.alias("address"),
        salvaged.alias("salvaged"),
    )


def _strip_comments_and_whitespace(address: Column) -> Column:
    return regexp_replace(address, rf"(?s)({_QUOTED}|{_LITERAL})|{_COMMENT}|\s++", "$1")


def _normalize_display_name(phrase: Column) -> Column:
    """Strip comments, quotes and escapes from a display name, and collapse whitespace."""
    without_comments = regexp_replace(phrase, f"(?s)({_QUOTED})|{_COMMENT}", "$1")
    unescaped = regexp_replace(without_comments, r'(?s)\\(.)|"', "$1")
    return trim(regexp_replace(unescaped, r"\s+", " "))
