"""Parse a web page into text blocks annotated with their enclosing markup. Blocks are not classified here."""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Roles inferred from an element's tag or names. SUSPECT means a name mixes a boilerplate keyword with other words.
ARTICLE = "article"
MAIN = "main"
HEAD = "head"
SUSPECT = "suspect"
# Boilerplate ("furniture") roles. Forms and elements with layout names can also wrap entire pages.
ADVERT, FORM, LAYOUT, FURNITURE = _FURNITURE_ROLES = (
    "advert",
    "form",
    "layout",
    "other furniture",
)
NO_HEADING = 7

# Block-level elements, void elements, and elements whose content is not body text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_HEADING_RANKS = {f"h{rank}": rank for rank in range(1, NO_HEADING)}
# Formatting-only elements, which are often misnested or left unclosed.
_FORMATTING_TAGS = frozenset("b em i s small strong u".split())
# Elements whose end tag may be omitted before another element of the same type.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p tr".split())
_TAG_ROLES = {
    **dict.fromkeys("aside dialog footer menu nav".split(), FURNITURE),
    **{"article": ARTICLE, "main": MAIN, "header": HEAD, "form": FORM},
}

# Keywords in class, id and role attributes that identify page sections.
_ROLE_WORDS = {
    ADVERT: "ad ads advert advertisement adverts promo sponsor sponsored".split(),
    FURNITURE: """alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
        cookie cookies copyright dialog disqus footer masthead modal newsletter notice pagination popup related replies
        reply respond share sharing social subscribe""".split(),
    LAYOUT: "menu nav navbar navigation sidebar toolbar topbar widget".split(),
    HEAD: ["header"],
}
# Section ids often repeat the section title, so these keywords may indicate a topic rather than a role.
_TOPIC_WORDS = (
    "consent cookies copyright dialog menu navigation pagination sharing social".split()
)
# Words that only describe position or structure and do not affect the inferred role.
_NEUTRAL_WORDS = """area article articles bar block body bottom box button buttons col column container content entry
    form global inner item items left link links list main module outer page panel post posts primary reader right
    secondary section side site slot stories story text this thread tools top unit user wrap wrapper""".split()
_ARTICLE_NAME = re.compile(r"(article|entry|post|story)([-_]*(body|content|text))?")
_MAIN_NAME = re.compile(r"main([-_]*(body|content|text))?")
# Modifiers such as "has-sidebar" or "content-sidebar-wrap" describe an element without identifying its role.
_MODIFIER_NAME = re.compile(
    r"(^|[-_])(category|has|layout|no|tag|with|without)[-_]|content[-_]+sidebar"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises when parsing integers with thousands of digits. Such references are not valid characters anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element with its preorder index, that of its last descendant, and its nearest ancestor of each kind.

    A ``container`` is a candidate for holding the article: either explicitly marked as such, or a div or table cell.
    """

    tag: str
    number: int = 0
    last_number: float = math.inf
    role: str | None = None
    block: Element | None = None
    container: Element | None = None
    furniture: Element | None = None
    head: Element | None = None
    suspect: Element | None = None
    is_link: bool = False
    is_silent: bool = False
    paragraphs: int = 0

    def contains(self, other: Element) -> bool:
        return self.number <= other.number <= self.last_number


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with its link density and heading rank, if any."""

    text: str
    link_density: float
    rank: int
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order. One ``<br>`` is whitespace; two in a row end a block."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    """Single-pass HTML parser that tracks open elements on a stack."""

    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        root.block = root.container = root
        self.blocks: list[Block] = []
        self._open = [root]
        self._open_tags = Counter()
        self._elements = 0
        self._role_of = functools.cache(_role_of)
        self._start_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
            return
        if tag in _FORMATTING_TAGS and not attrs:
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].block.tag == "p" and not self._open_tags["noscript"]:
                self.handle_endtag("p")
        if tag in ("tr", "td", "th") and self._open[-1].block.tag in ("td", "th"):
            self.handle_endtag(self._open[-1].block.tag)
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].block.tag,
            self._open[-1].tag,
        ):
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p":
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            element.last_number = self._elements
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_silent:
            return
        self._parts.append(data)
        if not data.isspace():
            self._after_break = False
            # An inline element's role applies only if it contains the whole block, so it never splits a sentence.
            is_same_section = (
                self._holder is None or self._holder.furniture is element.furniture
            )
            self._holder = self._holder or element if is_same_section else element.block
            self._linked += element.is_link and sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _start_block(self) -> None:
        self._parts, self._holder, self._linked, self._after_break = [], None, 0, False

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text, element = " ".join(words), self._holder
            rank = _HEADING_RANKS.get(element.block.tag, NO_HEADING)
            self.blocks.append(
                Block(text, self._linked / (len(text) - len(words) + 1), rank, element)
            )
            element.container.paragraphs += (
                element.block.tag == "p" and not element.head
            )
        self._start_block()

    def _element(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        has_topic_id = (tag == "section" or tag in _HEADING_RANKS) and attrs.get(
            "id", ""
        ).lower() in _TOPIC_WORDS
        role_attrs = (
            ("class", "role", "itemprop")
            if has_topic_id
            else ("class", "role", "itemprop", "id")
        )
        role = self._role_of(tag, " ".join(attrs.get(name, "") for name in role_attrs))
        in_article = parent.container.role == ARTICLE
        if tag == "article" and in_article and parent.container.paragraphs:
            # Per the HTML standard, a nested article is a comment on the outer article.
            role = FURNITURE
        hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        is_boilerplate = role in _FURNITURE_ROLES
        is_division = (
            tag in ("center", "div", "td")
            or tag == "section"
            and not parent.container.tag
        )
        starts_container = not in_article and (
            role in (ARTICLE, MAIN) or is_division and parent.container.role != MAIN
        )

        self._elements += 1
        element = Element(tag, self._elements, role=role)
        element.block = element if is_block else parent.block
        element.container = (
            element if starts_container or is_boilerplate else parent.container
        )
        # Ancestors of <main> cannot be boilerplate, so it does not inherit their roles.
        if tag != "main":
            element.furniture = element if is_boilerplate else parent.furniture
            element.head = element if role == HEAD else parent.head
            element.suspect = (
                element if role == SUSPECT and is_block else parent.suspect
            )
        # Titles can link to their own page, so anchors inside h1 and h2 do not count as links.
        element.is_link = (
            parent.is_link
            or tag == "a"
            and "href" in attrs
            and parent.block.tag not in ("h1", "h2")
        )
        element.is_silent = (
            parent.is_silent
            or tag in _NON_CONTENT_TAGS
            or bool(hidden)
            or role == ADVERT
            and not is_block
        )
        return element


def _role_of(tag: str, names: str) -> str | None:
    """Infer an element's role from its tag and names. Boilerplate roles take precedence on conflict."""
    if tag in ("html", "body", "main"):
        return _TAG_ROLES.get(tag)
    kebab_names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split()
    roles = {
        _TAG_ROLES.get(tag),
        *(
            _infer_role_from_name(name)
            for name in kebab_names
            if not _MODIFIER_NAME.search(name)
        ),
    }
    if tag not in ("div", "header", "section"):
        roles.discard(HEAD)
    precedence = ADVERT, FURNITURE, LAYOUT, FORM, HEAD, ARTICLE, MAIN, SUSPECT
    return next((role for role in precedence if role in roles), None)


def _infer_role_from_name(name: str) -> str | None:
    """Infer a role from a single name. A definite role requires every non-neutral word to be a role keyword.

    For example, "comment-list" is boilerplate, but "share-price" is only ``SUSPECT``.
    """
    if _ARTICLE_NAME.fullmatch(name):
        return ARTICLE
    if _MAIN_NAME.fullmatch(name):
        return MAIN
    roles = {
        _WORD_ROLES.get(word)
        for word in re.findall("[a-z]{2,}", name)
        if word not in _NEUTRAL_WORDS
    }
    if None in roles:
        return SUSPECT if roles.intersection(_FURNITURE_ROLES) else None
    return next((role for role in _ROLE_WORDS if role in roles), None)


# Keywords also match when concatenated with a neutral word, as in "commentlist" or "topnav".
_WORD_ROLES = {
    compound: role
    for role, words in _ROLE_WORDS.items()
    for word in words
    for neutral in ("", *_NEUTRAL_WORDS)
    for compound in (word + neutral, neutral + word)
}
