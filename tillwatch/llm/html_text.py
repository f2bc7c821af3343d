"""Extract the main text of web pages by two-pass block classification (based on Pomikalek 2011).

The first pass classifies each block by length, stop word density and link density. The second pass
resolves short and nearly good blocks using their nearest good or bad neighbours.

Between the passes, markup hints are checked against the first-pass labels. An element whose name
suggests boilerplate is dropped unless its blocks look like main content. An element that contains
prose is treated as an *article*, in which a short paragraph, table cell or line of code needs only
one good neighbour to be kept.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.batches import map_slices
from tillwatch.llm.columns import text_or_empty
from tillwatch.llm.html_blocks import (
    HEADINGS,
    Block,
    Division,
    Page,
    Region,
    Suspicion,
    parse_page,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they
    this to was we were which will with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los más no para por se su una y
    """.split())

# Text directly inside these tags has no semantic markup.
_BARE_TAGS = ("body", "div")
# A marked-up article is treated as a teaser if a later division has over this many times its text.
_TEASER_FACTOR = 2
_COMMENTS_LINE = re.compile(
    r"\b(comments?|responses|replies|kommentare|commentaires|comentarios)\b",
    re.IGNORECASE,
)

Label = Enum("Label", "GOOD BAD NEARLY_GOOD SHORT")
_PROSE_LABELS = (Label.GOOD, Label.NEARLY_GOOD)


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters and densities are fractions."""

    short_below: int = 70
    long_from: int = 150
    some_stop_words: float = 0.08
    many_stop_words: float = 0.15
    most_link_text: float = 0.35
    most_link_text_in_story: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Add ``output_col`` with each page's main content blocks, in order and one per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    text-free pages produce an empty string. Malformed markup of any length or depth is parsed on a
    best-effort basis, and blocks are not deduplicated. Empty input produces an empty DataFrame.
    No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> list[str]:
        return [extract_page_text(page, rules) for page in batch.to_pylist()]

    return pages.withColumn(
        output_col, map_slices(text_or_empty(html_col), extract_batch, "string")
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html, rules.stop_words)
    labels = [
        classify_block(block, rules) if block.text else None for block in page.blocks
    ]
    for division in _filter_outermost(_find_boilerplate(page, labels)):
        labels[division.start : division.end] = [None] * len(division.blocks)
    for index in _find_post_article_blocks(page, labels):
        labels[index] = None

    articles = _find_articles(page, labels)
    adjusted_labels = dict(enumerate(label or Label.BAD for label in labels))
    if any(map(_make_range_sum(_flag_titles(page, labels)), articles)):
        adjusted_labels |= {
            i: Label.BAD
            for i, label in adjusted_labels.items()
            if label is Label.NEARLY_GOOD
        }
    for article in articles:
        adjusted_labels |= _label_article_blocks(page, article, labels, rules)

    # Boilerplate inside an article has no label, so it is skipped when looking up neighbours.
    blocks = [page.blocks[index] for index, label in adjusted_labels.items() if label]
    is_heading = [block.tag in HEADINGS for block in blocks]
    keep_mask = reclassify_by_context(
        [label for label in adjusted_labels.values() if label], is_heading
    )
    return "\n".join(
        block.text for block, keep in zip(blocks, keep_mask, strict=True) if keep
    )


def classify_block(block: Block, rules: BlockRules) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    if block.link_share > rules.most_link_text or _is_page_notice(block):
        return Label.BAD
    if len(block.text) < rules.short_below:
        return Label.SHORT
    if (
        block.stop_word_share >= rules.many_stop_words
        and len(block.text) >= rules.long_from
    ):
        return Label.GOOD
    return (
        Label.NEARLY_GOOD
        if block.stop_word_share >= rules.some_stop_words
        else Label.BAD
    )


def reclassify_by_context(
    labels: Sequence[Label], is_heading: Sequence[bool]
) -> list[bool]:
    """Return a mask of the blocks to keep, based on their neighbours (second pass).

    A nearly good block is kept if it has a good neighbour or the page has no good blocks. A short
    block then needs good neighbours on both sides, or only after it if it is a heading. Page
    boundaries count as bad.
    """
    if Label.GOOD not in labels:
        labels = [
            Label.GOOD if label is Label.NEARLY_GOOD else label for label in labels
        ]
    labels = [
        (
            (Label.GOOD if Label.GOOD in neighbours else Label.BAD)
            if label is Label.NEARLY_GOOD
            else label
        )
        for label, neighbours in zip(
            labels, _nearest_definite_labels(labels), strict=True
        )
    ]
    return [
        after is Label.GOOD and (before is Label.GOOD or heading)
        for (before, after), heading in zip(
            _nearest_definite_labels(labels), is_heading, strict=True
        )
    ]


def _nearest_definite_labels(labels: Sequence[Label]) -> Iterator[tuple[Label, Label]]:
    """Return the nearest good or bad label on each side of each block, including its own."""

    def forward_fill(ordered_labels: Iterable[Label]) -> list[Label]:
        last = Label.BAD
        return [
            last := label if label in (Label.GOOD, Label.BAD) else last
            for label in ordered_labels
        ]

    return zip(forward_fill(labels), reversed(forward_fill(reversed(labels))))


def _find_boilerplate(page: Page, labels: list[Label | None]) -> Iterator[Division]:
    """Yield the suspected boilerplate divisions whose blocks do not look like main content.

    Slight suspicion is overridden by prose or a title. Overriding strong suspicion requires both
    or, if the page has no title, a marked-up article and all of the page's prose.
    """
    root = page.divisions[0]
    count_titles = _make_range_sum(_flag_titles(page, labels))
    count_prose = _make_range_sum(label in _PROSE_LABELS for label in labels)
    count_article_blocks = _make_range_sum(
        block.container.region is Region.ARTICLE for block in page.blocks
    )
    for division in page.divisions:
        if division.suspicion is Suspicion.SLIGHT and not (
            count_prose(division) or count_titles(division)
        ):
            yield division
        elif division.suspicion is Suspicion.STRONG:
            is_main_article = (
                count_article_blocks(division)
                and count_prose(division) == count_prose(root)
                and not count_titles(root)
            )
            if not (
                count_prose(division) and (count_titles(division) or is_main_article)
            ):
                yield division


def _find_post_article_blocks(page: Page, labels: list[Label | None]) -> Iterator[int]:
    """Yield the indices of likely reader comments after the first marked-up article with prose.

    Until a line introduces the comments section, further articles are kept, as are titled or much
    longer divisions. An untitled article may be only part of the text, so later blocks in its
    enclosing division are kept too.
    """
    count_good = _make_range_sum(label is Label.GOOD for label in labels)
    count_titles = _make_range_sum(_flag_titles(page, labels))
    count_chars = _make_range_sum(len(block.text) for block in page.blocks)
    in_comments = False
    article = next(
        (d for d in page.divisions if d.region is Region.ARTICLE and count_good(d)),
        None,
    )
    for index in range(article.end, len(labels)) if article else ():
        container = page.blocks[index].container
        text = page.blocks[index].text
        in_comments |= labels[index] is Label.SHORT and bool(
            _COMMENTS_LINE.search(text)
        )
        if container.start < article.end:
            keep = not count_titles(article) and container is not page.divisions[0]
        else:
            keep = count_titles(container) or count_chars(
                container
            ) > _TEASER_FACTOR * count_chars(article)
        if in_comments or not (keep or container.region is Region.ARTICLE):
            yield index


def _find_articles(page: Page, labels: list[Label | None]) -> list[Division]:
    """Return the marked-up regions with prose or a title, and the direct containers of either.

    If no prose is detected, for example in an unsupported language, only the markup is used.
    """
    root = page.divisions[0]
    title_flags = _flag_titles(page, labels)
    count_good = _make_range_sum(label is Label.GOOD for label in labels)
    count_titles = _make_range_sum(title_flags)
    count_prose = _make_range_sum(label in _PROSE_LABELS for label in labels)
    candidates = [
        block.container
        for block, label in zip(page.blocks, labels)
        if label is Label.GOOD
    ]
    for index in (index for index, is_title in enumerate(title_flags) if is_title):
        container = page.blocks[index].container
        title_section = (
            Division(index, end=root.end) if container is root else container
        )
        if count_prose(title_section) or not count_good(root):
            candidates.append(title_section)
    for region in (Region.ARTICLE, Region.MAIN):
        in_region = [
            division for division in page.divisions if division.region is region
        ]
        with_content = [
            division
            for division in in_region
            if count_good(division) or count_titles(division)
        ]
        if selected := with_content or ([] if count_good(root) else in_region):
            candidates += selected
            break
    return _filter_outermost(
        division for division in candidates if division is not root
    )


def _label_article_blocks(
    page: Page, article: Division, labels: list[Label | None], rules: BlockRules
) -> dict[int, Label | None]:
    """Promote content other than link lists to nearly good, or to good at the article's edges."""
    article_labels = {index: labels[index] for index in article.blocks}
    has_prose = Label.GOOD in article_labels.values()
    for index in (
        index
        for index, label in article_labels.items()
        if label not in (None, Label.GOOD)
    ):
        block = page.blocks[index]
        is_content = (
            block.tag not in _BARE_TAGS or block.container is article or not has_prose
        )
        # For a subheading, check the next block so that a link list's heading is dropped with it.
        reference_block = page.blocks[
            min(index + (block.tag in HEADINGS), article.end - 1)
        ]
        is_link_list = (
            reference_block.link_share > rules.most_link_text_in_story
            and block.tag != "h1"
        )
        if is_content and not is_link_list and not _is_page_notice(block):
            article_labels[index] = Label.NEARLY_GOOD
    non_short = [
        index
        for index, label in article_labels.items()
        if label not in (None, Label.SHORT)
    ]
    edge_indices = (
        i
        for i in non_short[:1] + non_short[-1:]
        if article_labels[i] is Label.NEARLY_GOOD
    )
    return article_labels | dict.fromkeys(edge_indices, Label.GOOD)


def _is_page_notice(block: Block) -> bool:
    return "©" in block.text and block.container.region is Region.PAGE


def _flag_titles(page: Page, labels: list[Label | None]) -> list[bool]:
    return [
        bool(label) and block.tag == "h1" for block, label in zip(page.blocks, labels)
    ]


def _make_range_sum(block_values: Iterable[int]) -> Callable[[Division], int]:
    prefix_sums = list(accumulate(block_values, initial=0))
    return lambda division: prefix_sums[division.end] - prefix_sums[division.start]


def _filter_outermost(divisions: Iterable[Division]) -> list[Division]:
    outermost: list[Division] = []
    for division in sorted(divisions, key=lambda d: (d.start, -d.end)):
        if not outermost or division.start >= outermost[-1].end:
            outermost.append(division)
    return outermost
