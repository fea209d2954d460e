"""Article extraction by propagating paragraph scores up the DOM tree.

Each block earns points for its length and comma count. Its container receives them in full, and
more distant ancestors receive a fraction. A container's score is its points discounted by link
density. The best container is selected, along with siblings that appear to be part of the article.

Elements whose names suggest boilerplate, such as comments or a sidebar, do not propagate points
to their ancestors. Because such an element may only be a wrapper, its name is ignored if it
contains a title and an article body, or if the page has no other prose.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from mailgauge.llm.html.outline import HEADINGS, PARAGRAPHS, Block, Container, Outline
from mailgauge.llm.rows import utf8
from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

_COMMAS = ",،、，"
_CHARS_PER_POINT = 100
_MIN_PARAGRAPH_CHARS = 25
_MIN_STORY_CHARS = 500
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_TITLE_POINTS = 5
_ARTICLE_POINTS = 25

_SUBSTANTIAL_POINTS = 10
_SIBLING_POINTS_RATIO = 0.2
_MIN_SIBLING_CHARS = 80
_MAX_PROSE_LINK_DENSITY = 0.25
_MIN_MENU_LINK_DENSITY = 0.7
_PROSE_TAGS = PARAGRAPHS | {
    "blockquote",
    "dl",
    "figure",
    "hgroup",
    "ol",
    "section",
    "ul",
}
_MENU_TAGS = {"div", "ol", "section", "table", "ul"}


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to ``html``, without a shuffle."""
    return pages_df.withColumn("text", main_text("html"))


def main_text(html: Column | str) -> Column:
    """Return the article's blocks, one per line, or an empty string for null or no blocks."""

    @arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        outlines = (
            Outline(page.as_py().decode("utf-8-sig", "replace")) for page in pages
        )
        texts = [
            "\n".join(block.text for block in article_blocks(page)) for page in outlines
        ]
        return pa.array(texts, pa.string())

    return extract_articles(utf8(html))


def article_blocks(page: Outline) -> list[Block]:
    """Return the blocks of the best container and its selected siblings, in document order."""
    _propagate_scores(page)
    best = _best_container(page)
    if best is None:
        return []
    best = _expand_to_article(best)
    selected = set()
    for container in page.containers:
        is_content_child = (
            container.parent in selected
            and not container.is_suspect
            and not _is_menu(container)
        )
        if (
            is_content_child
            or container is best
            or _is_article_sibling(container, best, follows=best in selected)
        ):
            selected.add(container)
    return [block for block in page.blocks if block.container in selected]


def _propagate_scores(page: Outline) -> None:
    n_blocks = Counter(block.container for block in page.blocks)
    for container, text, n_link_chars in page.blocks:
        container.n_chars += len(text)
        container.n_link_chars += n_link_chars
        points = min(1, len(text) / _MIN_PARAGRAPH_CHARS) + len(text) / _CHARS_PER_POINT
        container.has_title |= container.tag == "h1"
        points += sum(map(text.count, _COMMAS)) + _TITLE_POINTS * container.has_title
        is_single_block_div = (
            container.tag == "div" and container.is_leaf and n_blocks[container] == 1
        )
        is_paragraph = container.tag in PARAGRAPHS or (
            is_single_block_div and not container.is_article
        )
        weights = (0, *_ANCESTOR_WEIGHTS) if is_paragraph else _ANCESTOR_WEIGHTS
        for weight in weights:
            container.points += weight * points
            if container.is_suspect or container.parent is None:
                break
            container = container.parent
    for container in reversed(page.containers[1:]):
        if (
            container.has_title
            and container.n_chars - container.n_link_chars >= _MIN_STORY_CHARS
        ):
            container.is_suspect = False
        if not container.is_suspect:
            container.parent.n_chars += container.n_chars
            container.parent.n_link_chars += container.n_link_chars
            container.parent.has_title |= container.has_title


def _best_container(page: Outline) -> Container | None:
    """Return the top-scoring prose container among those least nested in suspected boilerplate."""
    boilerplate_depth = {None: 0}
    is_in_article = {None: False}
    for container in page.containers:
        parent = container.parent
        boilerplate_depth[container] = boilerplate_depth[parent] + container.is_suspect
        inherits_article_flag = is_in_article[parent] and not container.is_suspect
        is_in_article[container] = container.is_article or inherits_article_flag

    def is_candidate(container: Container) -> bool:
        if container.points == 0 or _link_density(container) >= _MIN_MENU_LINK_DENSITY:
            return False
        return not boilerplate_depth[container] or is_substantial(container)

    def is_substantial(container: Container) -> bool:
        return is_in_article[container] or _score(container) >= _SUBSTANTIAL_POINTS

    def get_ranking_key(container: Container) -> tuple:
        is_long = container.n_chars - container.n_link_chars >= _CHARS_PER_POINT
        return (
            is_long or is_in_article[container],
            -boilerplate_depth[container],
            _score(container),
        )

    return max(filter(is_candidate, page.containers), key=get_ranking_key, default=None)


def _expand_to_article(best: Container) -> Container:
    """Walk up from a section, list or quotation to its article, and through any wrappers."""
    ancestor = best
    while ancestor.parent and not ancestor.is_suspect and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        best = ancestor
    while best.parent and not best.is_suspect:
        is_fragment = (
            best.tag in _PROSE_TAGS and not best.is_article and best.parent.parent
        )
        if not is_fragment and best.parent.n_chars > best.n_chars:
            break
        best.parent.points = max(best.parent.points, best.points)
        best.parent.is_article |= best.is_article
        best = best.parent
    return best


def _is_article_sibling(sibling: Container, best: Container, follows: bool) -> bool:
    """Return whether a container is a sibling of ``best`` with its title or more of its text."""
    if sibling.parent is not best.parent or sibling.is_suspect:
        return False
    if _link_density(sibling) > _MAX_PROSE_LINK_DENSITY:
        return False
    if sibling.has_title or sibling.tag in HEADINGS:
        return not follows and not best.has_title
    if best.tag in ("article", "main") or sibling.n_chars < _MIN_SIBLING_CHARS:
        return False
    same_tag_and_class = (sibling.tag, sibling.style_class) == (
        best.tag,
        best.style_class,
    )
    if sibling.tag in PARAGRAPHS or (same_tag_and_class and best.style_class):
        return True
    is_strong_candidate = (
        sibling.is_article >= best.is_article and sibling.points >= _SUBSTANTIAL_POINTS
    )
    return (
        same_tag_and_class or is_strong_candidate
    ) and sibling.points >= _SIBLING_POINTS_RATIO * best.points


def _is_menu(container: Container) -> bool:
    return (
        container.tag in _MENU_TAGS
        and _link_density(container) >= _MIN_MENU_LINK_DENSITY
    )


def _score(container: Container) -> float:
    points = container.points + _ARTICLE_POINTS * container.is_article
    return points * (1 - _link_density(container))


def _link_density(container: Container) -> float:
    return container.n_link_chars / max(1, container.n_chars)
