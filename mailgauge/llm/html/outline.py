"""HTML parsing into a tree of block containers and a list of text blocks, without boilerplate."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "caption",
    "figcaption",
    "summary",
}

_BLOCK_TAGS = PARAGRAPHS | set(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = {"html", "head", "body"}

# Maps a start tag to (open tags it implicitly closes, tags that act as a scope boundary).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog fieldset footer iframe label menu nav noscript object script "
    "select style svg template textarea title video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)

# Keywords in a class or id that indicate boilerplate or article content, respectively.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo recommended related replies share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_ARTICLE_WORDS = set("article body content entry main post story text".split())

# Modifier classes such as "tag-social" or "has-sidebar" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:tag|category|has|no)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Container:
    """A block-level element. After the page is scored, its counts include descendant text."""

    tag: str
    parent: "Container | None"
    style_class: str = ""
    is_article: bool = False
    is_suspect: bool = False
    is_leaf: bool = True
    has_title: bool = False
    points: float = 0.0
    n_chars: int = 0
    n_link_chars: int = 0


class Block(NamedTuple):
    """A run of text between block boundaries, with whitespace collapsed to single spaces."""

    container: Container
    text: str
    n_link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    container: Container
    is_hidden: bool
    is_in_article: bool


class Outline(HTMLParser):
    """Parser that collects a page's ``containers`` (parents first) and ``blocks`` (document order).

    Any input is accepted: unclosed elements end with their parent, unmatched end tags are ignored,
    and nesting is handled without recursion. One ``<br>`` becomes a space; two in a row end a block.
    """

    def __init__(self, html: str):
        super().__init__()
        self.containers = [Container("body", None)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("body", self.containers[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._n_link_chars = 0
        self._link_depth = 0
        self._after_break = False
        # HTMLParser fails on very long numeric references and on "<![" (a comment to browsers).
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<!_[")))
        # Flush the last block. Calling close() would emit an unterminated comment as text.
        self.feed("<p>")
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag in _BLOCK_TAGS:
            self._close_from(self._innermost(["p"]))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and tag not in _IGNORED_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close_from(self._innermost(HEADINGS if tag in HEADINGS else [tag]))

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._link_depth:
                self._n_link_chars += len(" ".join(data.split()))

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        _, container, is_hidden, is_in_article = self._open[-1]
        style_class = attributes.get("class", "")
        class_and_id = f"{style_class} {attributes.get('id', '')}"
        words = {
            word.lower()
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", class_and_id))
        }
        is_header = (tag == "header" or "header" in words) and not is_in_article
        has_article_markup = (
            tag in ("article", "main") or attributes.get("role") == "main"
        )
        is_suspect = (
            is_header or tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_article = not is_suspect and (
            has_article_markup or not words.isdisjoint(_ARTICLE_WORDS)
        )
        is_hidden |= _is_boilerplate(tag, attributes) or (
            is_suspect and tag not in _BLOCK_TAGS
        )
        if tag in _BLOCK_TAGS and not is_hidden:
            container.is_leaf = False
            container = Container(tag, container, style_class, is_article, is_suspect)
            self.containers.append(container)
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, container, is_hidden, is_in_article or is_article)
        )

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element with one of the tags, or 0 if none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._depths[self._open.pop().tag].pop()
        if self._link_depth >= len(self._open):
            self._link_depth = 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open[-1].container, text, self._n_link_chars)
            )
        self._parts, self._n_link_chars, self._after_break = [], 0, False


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
