"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The rules follow Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass
classifies each block independently by length, link density and stop-word density. The second reclassifies short and
doubtful blocks using the labels of their nearest good or bad neighbours.

Every block of every page goes through both passes. Markup never keeps or drops a block directly: it determines the
block's context, which scales the first-pass thresholds and sets how many good neighbours the second pass requires.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.batches import with_arrow_columns, text_or_empty
from candlemill.llm.html_blocks import (
    ARTICLE,
    FORM,
    HEAD,
    LAYOUT,
    MAIN,
    NO_HEADING,
    Block,
    Element,
    parse_blocks,
)
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we with
    als auch auf aus bei das dem den der des die ein eine einen er es für im ist mit nicht sich sie und von zu
    au avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui sur un une
    al como con del el las lo los no para pero por se su una y
    """.split())

# Advert labels and comment section headings in the same languages.
_ADVERT_LABEL = re.compile(
    r"\W*(advertisements?|sponsored( content)?|anzeige|werbung|publicité|publicidad)\W*",
    re.I,
)
_COMMENTS = "comments?|kommentare?|commentaires?|comentarios?"
_COMMENTS_HEADING = re.compile(
    rf"(\d+|no|one) ({_COMMENTS}|responses?|repl(y|ies)|thoughts? on [“\"].*)( (on|to) .*)?:?"
    rf"|(reader |user )?({_COMMENTS})( ?\(\d+\))?:?|leave a (comment|reply)",
    re.I,
)
# Sentence terminators and table cell separators, which keyword lists lack.
_PUNCTUATION = re.compile(r"[.!?…|。！？]")
# CJK characters, each of which carries about as much information as three letters.
_WIDE_CHARACTERS = re.compile(r"[\u3040-\u9fff\uac00-\ud7af]")
# A block with fewer distinct words than this may lack stop words by chance.
_MIN_PROSE_WORDS = 12

GOOD = "good"
BAD = "bad"
SHORT = "short"
DOUBTFUL = "doubtful"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, and densities are fractions of a block."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.08
    high_stop_density: float = 0.18
    max_link_density: float = 0.33


class MarkupContext(NamedTuple):
    """First-pass threshold multipliers, and the number of good neighbours a short block needs in the second pass.

    When ``vouched`` is set, article boundaries and boilerplate inside the article count as good neighbours.
    """

    lengths: float
    links: float
    stop_words: float
    good_sides: int
    vouched: bool = False


IN_ARTICLE = MarkupContext(
    lengths=1, links=2, stop_words=0.25, good_sides=1, vouched=True
)
SUSPECT_IN_ARTICLE = MarkupContext(
    lengths=1, links=1, stop_words=1, good_sides=1, vouched=True
)
# Dates and bylines above the article. A block has only two neighbours, so requiring three always drops short blocks.
IN_ARTICLE_HEAD = MarkupContext(lengths=1, links=1, stop_words=1, good_sides=3)
UNMARKED = MarkupContext(lengths=1, links=1, stop_words=1, good_sides=2)
SUSPECT = MarkupContext(lengths=3, links=0.5, stop_words=1.25, good_sides=2)
# Notices and comments are also prose, so treat everything but extremely long blocks as short.
IN_BOILERPLATE = MarkupContext(lengths=5000, links=0.5, stop_words=1.5, good_sides=3)


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, total block count ``n_blocks``, and retained block count ``n_kept``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null pages, empty pages and pages without main content produce an empty string; empty input
    produces no rows. Malformed HTML is parsed on a best-effort basis. If article candidates tie, the first is used.
    Each row is processed independently and in full, using about ten times its size in memory (more if it is nearly
    all tags). Existing columns with the output names are replaced. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> list[Sequence]:
        return list(zip(*(main_text(html, rules) for html in html_batch.to_pylist())))

    return with_arrow_columns(
        pages,
        [text_or_empty(html_column)],
        extract_batch,
        "text string, n_blocks long, n_kept long",
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> tuple[str, int, int]:
    """Return a page's main text, total block count and retained block count."""
    blocks = parse_blocks(html)
    contexts = get_markup_contexts(blocks, rules)
    labels = reclassify_by_neighbours(
        blocks, contexts, classify_blocks(blocks, contexts, rules)
    )
    retained_texts = [
        block.text for block, label in zip(blocks, labels) if label == GOOD
    ]
    return "\n".join(retained_texts), len(blocks), len(retained_texts)


def classify_blocks(
    blocks: list[Block], contexts: list[MarkupContext], rules: BlockRules
) -> list[str]:
    """Classify each block independently, ignoring stop-word density if most of the page's prose lacks stop words."""
    densities = [_stop_word_density(block.text, rules) for block in blocks]
    weighted_votes = (
        len(block.text) * (1 if density >= rules.low_stop_density else -1)
        for block, density, context in zip(blocks, densities, contexts)
        if context is not IN_BOILERPLATE
        and (density or _PUNCTUATION.search(block.text))
    )
    if sum(weighted_votes) <= 0:
        densities = [1.0] * len(blocks)
    return [
        _classify_block(*block_args, rules)
        for block_args in zip(blocks, densities, contexts)
    ]


def reclassify_by_neighbours(
    blocks: list[Block], contexts: list[MarkupContext], labels: list[str]
) -> list[str]:
    """Reclassify doubtful blocks, then short blocks. Doubtful blocks need one fewer good neighbour than short ones.

    Headings are classified by the content that follows them, except that the article headline is always retained.
    """
    candidates = zip(labels, contexts, _find_good_neighbours(labels, contexts))
    labels = [
        (
            _to_label(sum(neighbours) >= context.good_sides - 1)
            if label == DOUBTFUL
            else label
        )
        for label, context, neighbours in candidates
    ]
    next_label = BAD
    good_neighbours = _find_good_neighbours(labels, contexts)
    for i in reversed(range(len(blocks))):
        (good_before, good_after), context, rank = (
            good_neighbours[i],
            contexts[i],
            blocks[i].rank,
        )
        if rank < NO_HEADING:
            good_before = good_after = (
                good_after or next_label == GOOD or rank == 1 and context.vouched
            )
        if labels[i] == SHORT:
            labels[i] = _to_label(good_before + good_after >= context.good_sides)
        next_label = labels[i]
    return labels


def get_markup_contexts(blocks: list[Block], rules: BlockRules) -> list[MarkupContext]:
    """Return each block's markup context, relative to the container most likely to hold the article."""
    top_ranks: dict[Element, int] = {}
    for block in blocks:
        top_ranks[block.element.container] = min(
            top_ranks.get(block.element.container, NO_HEADING), block.rank
        )
    boilerplate_flags = _flag_labelled_boilerplate(blocks)
    content_root = _home(
        [block for block, flagged in zip(blocks, boilerplate_flags) if not flagged],
        top_ranks,
        rules,
    )
    return [
        (
            IN_BOILERPLATE
            if flagged
            else _get_markup_context(block, content_root, top_ranks)
        )
        for block, flagged in zip(blocks, boilerplate_flags)
    ]


def _classify_block(
    block: Block, stop_density: float, context: MarkupContext, rules: BlockRules
) -> str:
    length = _weighted_length(block.text) / context.lengths
    if block.link_density > rules.max_link_density * context.links:
        return BAD
    if length < rules.short_length:
        return SHORT
    if stop_density < rules.low_stop_density * context.stop_words:
        return (
            DOUBTFUL if context.vouched and not _is_non_prose_paragraph(block) else BAD
        )
    is_prose = stop_density >= rules.high_stop_density * context.stop_words
    return GOOD if is_prose and length >= rules.long_length else DOUBTFUL


def _weighted_length(text: str) -> int:
    return (
        len(text)
        if text.isascii()
        else len(text) + 2 * len(_WIDE_CHARACTERS.findall(text))
    )


def _stop_word_density(text: str, rules: BlockRules) -> float:
    words = text.lower().split()
    return sum(map(rules.stop_words.__contains__, words)) / len(words)


def _is_non_prose_paragraph(block: Block) -> bool:
    """Check for a long paragraph without sentence punctuation. Headings, code, cells and list items are exempt."""
    is_paragraph = block.element.block.tag in ("p", "div", "section", "article")
    return (
        is_paragraph
        and not _PUNCTUATION.search(block.text)
        and len(set(block.text.split())) >= _MIN_PROSE_WORDS
    )


def _to_label(is_good: bool) -> str:
    return GOOD if is_good else BAD


def _find_good_neighbours(
    labels: list[str], contexts: list[MarkupContext]
) -> list[tuple[bool, bool]]:
    """Return, for each block, whether the nearest GOOD or BAD block before and after it counts as a good neighbour."""

    def flag_good_predecessors(
        labels: list[str], contexts: list[MarkupContext]
    ) -> list[bool]:
        states = ((label, context.vouched) for label, context in zip(labels, contexts))
        predecessors = accumulate(
            states,
            lambda acc, x: x if x[0] in (GOOD, BAD) else acc,
            initial=(BAD, False),
        )
        return [
            label == GOOD or context.vouched and not vouched
            for (label, vouched), context in zip(predecessors, contexts)
        ]

    return list(
        zip(
            flag_good_predecessors(labels, contexts),
            flag_good_predecessors(labels[::-1], contexts[::-1])[::-1],
        )
    )


def _flag_labelled_boilerplate(blocks: list[Block]) -> list[bool]:
    """Flag advert labels and comment sections introduced by a heading such as "3 comments".

    A comment section ends at the next heading of the same or higher level, or at the end of its container.
    """
    flags, comments_heading = [], None
    for block in blocks:
        if comments_heading and (
            block.rank <= comments_heading.rank
            or not comments_heading.element.container.contains(block.element)
        ):
            comments_heading = None
        if (
            1 < block.rank < NO_HEADING
            and not comments_heading
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            comments_heading = block
        flags.append(
            bool(
                comments_heading
                or block.rank > 2
                and _ADVERT_LABEL.fullmatch(block.text)
            )
        )
    return flags


def _home(
    blocks: list[Block], top_ranks: dict[Element, int], rules: BlockRules
) -> Element | None:
    """Find the content root by scoring containers on non-link text length, boosted by headlines and semantic markup."""
    lengths: Counter[Element] = Counter()
    for block in blocks:
        if block.element.container.role or not block.element.head:
            lengths[block.element.container] += _weighted_length(block.text) * (
                1 - block.link_density
            )
    candidates = (
        node
        for node in lengths
        if node.tag == "article" or node.tag and lengths[node] >= rules.long_length
    )
    best_rank = min(
        (top_ranks[node] for node in candidates if not node.furniture),
        default=NO_HEADING,
    )
    scores = {
        node: _container_weight(node, top_ranks[node], best_rank)
        * (length + 2 * rules.long_length * (top_ranks[node] == 1))
        for node, length in lengths.items()
    }
    return max(filter(scores.get, scores), key=scores.get, default=None)


def _container_weight(container: Element, rank: int, best_rank: int) -> float:
    """Return the score multiplier for a container's text.

    An article wrapper can look like boilerplate, so such a container keeps a reduced weight if it holds the title.
    """
    if container.role == HEAD:
        return 0
    weight = (
        0.25
        if container.tag == "article" and rank > best_rank
        else {ARTICLE: 8, MAIN: 4}.get(container.role, 1)
    )
    if not (boilerplate := container.furniture):
        return weight
    max_title_rank = (
        NO_HEADING
        if boilerplate.role == FORM
        else 2 if boilerplate.role == LAYOUT else 1
    )
    return min(weight, 2) / 4 if rank <= max_title_rank else 0


def _get_markup_context(
    block: Block, content_root: Element | None, top_ranks: dict[Element, int]
) -> MarkupContext:
    """Return a block's markup context, ignoring the roles of ``content_root`` wrappers since they hold the article."""
    element = block.element
    container = block.element.container

    def role_applies(ancestor: Element | None) -> bool:
        return ancestor is not None and not ancestor.contains(content_root)

    if content_root is None or role_applies(element.furniture):
        return IN_BOILERPLATE
    rank = top_ranks[container]
    root_rank = top_ranks[content_root]
    # The page body contains every block, so being inside it is not evidence of article content.
    is_inside = content_root.tag and content_root.contains(element)
    # An article with a lower-level heading than the content root is a teaser outside it, or a comment if it has none.
    is_comment = rank == NO_HEADING and content_root.paragraphs > max(
        1, container.paragraphs / 3
    )
    if (
        container.tag == "article"
        and rank > root_rank
        and (is_comment or not is_inside)
    ):
        return IN_BOILERPLATE
    if is_inside or container.role == content_root.role == ARTICLE:
        if (
            role_applies(element.head)
            and block.rank == NO_HEADING
            and not _PUNCTUATION.match(block.text[-1])
        ):
            return IN_ARTICLE_HEAD
        return SUSPECT_IN_ARTICLE if role_applies(element.suspect) else IN_ARTICLE
    if (
        block.rank == 1 < root_rank
        and element.number < content_root.number
        and (container.tag or not element.head)
    ):
        return UNMARKED
    if (
        role_applies(element.head)
        or content_root.role in (ARTICLE, MAIN)
        and root_rank <= rank
        or "©" in block.text
    ):
        return IN_BOILERPLATE
    return SUSPECT if role_applies(element.suspect) else UNMARKED
