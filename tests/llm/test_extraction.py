"""Tests that the block rules extract the article and remove boilerplate. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import extraction, queries
from candlemill.llm.extraction import BlockRules, extract_main_text, main_text
from candlemill.llm.html_blocks import parse_blocks
from tests.llm.corpora import physical_plan

FIRST_PARAGRAPH = (
    "The mill stands at the bend of the river, and it has ground the grain of the valley for as long as anyone can "
    "remember, with a wheel that is turned by the water."
)
SECOND_PARAGRAPH = (
    "In the spring the stream is at its highest, and the miller has to open the gates so that the wheel is not torn "
    "from the wall by the force of the flood that comes down."
)
KEYWORDS = "flour grain wheat barley rye spelt oats maize millet bran semolina cheap best buy online discount offers"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
BODY = f"<h1>The mill</h1><p>{FIRST_PARAGRAPH}</p><p>It still runs.</p><h2>Floods</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"The mill\n{FIRST_PARAGRAPH}\nIt still runs.\nFloods\n{SECOND_PARAGRAPH}"
BOILERPLATE_HTML = f"""
    <div id="cookieNotice">{SECOND_PARAGRAPH}</div><aside><article><p>{FIRST_PARAGRAPH}</p></article></aside>
    <section class="comments"><h3>2 comments</h3><article><p>{FIRST_PARAGRAPH}</p></article></section>
    <form><p>{SECOND_PARAGRAPH}</p><label>Name</label><input><button>Send</button></form>
    <div class="ad-slot">{FIRST_PARAGRAPH}</div><p hidden>{FIRST_PARAGRAPH}</p><script>write("<p>{FIRST_PARAGRAPH}</p>")</script>
    <footer>{SECOND_PARAGRAPH}</footer>"""
# The same article with an <h2> title, and a comment longer than the article.
BODY_WITHOUT_H1 = BODY.replace("h1", "h2")
COMMENT = f"<p>I was there in May and it was as you say. {SECOND_PARAGRAPH * 4}</p>"
RULES_OFF = {
    "length": {"short_length": 0, "long_length": 0},
    "links": {"max_link_density": 2},
    "stop words": {"low_stop_density": 0, "high_stop_density": 0},
}


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Mills</title><header><h1>Site</h1>{FIRST_PARAGRAPH}</header><nav>{MENU}</nav>"
        f"<article>{BODY}</article>{BOILERPLATE_HTML}",
        f"<main>{BODY}{BOILERPLATE_HTML}<h3>See also</h3>{MENU}</main><div>{SECOND_PARAGRAPH}</div>",
        f'<body class="sidebar-left"><div class="has-sidebar">{MENU}'
        f'<div class="entry-content">{BODY}</div>{BOILERPLATE_HTML}</div>',
        f"<div>Site{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>{KEYWORDS}</div><div>© {FIRST_PARAGRAPH}</div>{BOILERPLATE_HTML}",
        f"<table><tr><td>{MENU}<td>{BODY}<tr><td>All rights reserved</table>",
        f"<form>{MENU}<div>{BODY}</div>{MENU}</form>",
        f"{MENU}{BODY}{MENU}<p>Imprint</p>",
        f"<main><article>{BODY}</article><div><p>{SECOND_PARAGRAPH}</p></div></main>",
        f"<main><header><h1>The mill</h1>3 May</header>{BODY[17:]}</main>",
        f'<div><h1>The mill</h1><div class="storyBody">{BODY[17:]}</div></div>{BOILERPLATE_HTML}',
        f'<div class="content-sidebar"><article>{BODY}</article><div>{SECOND_PARAGRAPH}</div></div>',
        f"<div>{BODY}</div>{MENU}<div><article>Another story</article></div>",
        f'<article><header><h1><a href="/mill">The mill</a></h1><p>3 May</p></header>{BODY[17:]}</article>',
    ],
)
def test_extracts_same_article_across_layouts(page):
    assert main_text(page)[0] == ARTICLE


@pytest.mark.parametrize("body", [BODY, BODY_WITHOUT_H1], ids=["h1", "h2"])
@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap"><div>{}</div></div>',
        '<div class="site nav-open"><div>{}</div></div>',
        '<div class="page menu-closed">{}</div>',
        '<article class="post comments-open">{}</article>',
        "<form><div>{}</div><input></form>",
        "<form>{}</form>",
        '<div id="sidebar"><main>{}</main></div>',
        "<article><article>{}</article></article>",
        '<div class="site right-sidebar"><div>{}</div></div><div>Made in a shed in 2024</div>',
        '<div class="widget"><article>{}</article></div>',
    ],
)
def test_extracts_article_inside_boilerplate_like_wrapper(wrapper, body):
    assert main_text(MENU + wrapper.format(body) + BOILERPLATE_HTML)[0] == ARTICLE


@pytest.mark.parametrize("body", [BODY, BODY_WITHOUT_H1], ids=["h1", "h2"])
@pytest.mark.parametrize("tag", ["main", "article", "div"])
@pytest.mark.parametrize(
    "extra",
    [
        f'<ol class="commentlist"><li>{COMMENT}<li>{COMMENT}</ol>',
        f'<div id="disqus_thread">{COMMENT * 9}</div>',
        f"<h3>3 comments</h3><div><h4>Ann</h4>{COMMENT}</div><div>{COMMENT}</div>",
        f"<section><h2>Comments (2)</h2>{COMMENT * 2}</section>",
        "<p>Advertisement</p>",
        f"<p>{KEYWORDS} {KEYWORDS.replace(' ', ', ') * 9}</p>",
        '<div class="share-buttons">Tell your friends</div><div class="share-fancy">Or <a href=x>post</a> it</div>',
    ],
    ids=["list", "thread", "heading", "section", "label", "keywords", "sharing"],
)
def test_removes_comments_and_ads_inside_article_container(extra, tag, body):
    assert main_text(f"{MENU}<{tag}>{body}{extra}</{tag}>")[0] == ARTICLE


@pytest.mark.parametrize("tag", ["main", "article", "div"])
@pytest.mark.parametrize(
    "page", ["<{0}>{1}<section>{2}{2}</section></{0}>", "<{0}>{1}</{0}>{2}{2}"]
)
def test_removes_comments_marked_up_as_articles(page, tag):
    assert (
        main_text(page.format(tag, BODY, f"<article>{COMMENT}</article>"))[0] == ARTICLE
    )


@pytest.mark.parametrize(
    "around", ["<div>{}</div>", '<div class="sidebar">{}</div>', "<aside>{}</aside>"]
)
def test_prefers_unmarked_article_over_teasers_in_article_tags(around):
    teaser = f"<article><h2>Another mill</h2><p>{SECOND_PARAGRAPH}</p></article>"
    assert main_text(f"<div>{BODY}</div>{around.format(teaser * 2)}")[0] == ARTICLE


@pytest.mark.parametrize("tag", ["main", "div"])
@pytest.mark.parametrize("repeats", [1, 50])
def test_keeps_headline_and_lead_before_article_element(tag, repeats):
    page = f"{MENU}<{tag}><h1>The mill</h1><p>{FIRST_PARAGRAPH}</p><article>{f'<p>{SECOND_PARAGRAPH}</p>' * repeats}</article></{tag}>"
    assert main_text(page + BOILERPLATE_HTML)[0].split("\n") == [
        "The mill",
        FIRST_PARAGRAPH,
        *[SECOND_PARAGRAPH] * repeats,
    ]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f'<header><h1>Site</h1></header>{MENU}{BOILERPLATE_HTML}<div id="consent"><h2>Hi</h2>{FIRST_PARAGRAPH}'
        )[0]
        == ""
    )


@pytest.mark.parametrize("tag", ["main", "article", "div"])
@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            '<p>It closed at <span class="share-price">41.20</span> today.</p>',
            "It closed at 41.20 today.",
        ),
        (
            '<p><span class="notice">Note:</span> it is <i class="related">late</i></p>',
            "Note: it is late",
        ),
        (
            '<section id="social-history"><h2>People</h2><p>Few came.</p></section>',
            "People\nFew came.",
        ),
        (
            f"<header><p>{SECOND_PARAGRAPH}</p><p>3 May</p><p>A short lead.</p></header>",
            f"{SECOND_PARAGRAPH}\nA short lead.",
        ),
        (
            '<table><tr class="header"><th>Year<th>Sacks<tr><td>1850<td>90</table>',
            "Year\nSacks\n1850\n90",
        ),
        (
            f"<h3>1 comment</h3>{COMMENT}<h2>Today</h2><p>{FIRST_PARAGRAPH}</p>",
            f"Today\n{FIRST_PARAGRAPH}",
        ),
        (f"<pre>{KEYWORDS}</pre>", KEYWORDS),
        (
            '<section id="cookies"><h2>Cookies</h2><p>We bake.</p></section>',
            "Cookies\nWe bake.",
        ),
    ],
    ids=[
        "inline name",
        "inline furniture",
        "section",
        "lead",
        "table",
        "after comments",
        "code",
        "subject",
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part, text, tag):
    assert (
        main_text(f"{MENU}<{tag}>{BODY}{part}</{tag}>{BOILERPLATE_HTML}")[0]
        == f"{ARTICLE}\n{text}"
    )


@pytest.mark.parametrize("page", ["<div>{}</div>", "{}", "<article>{}</article>"])
@pytest.mark.parametrize(
    "paragraph",
    [
        "Мельница стоит у излучины реки и мелет зерно всей долины. " * 3,
        "磨坊坐落在河湾处，磨着整个山谷的谷物。" * 3,
    ],
    ids=["Russian", "Chinese"],
)
def test_language_without_stop_words_falls_back_to_length_and_link_density(
    paragraph, page
):
    article = f"<h1>{paragraph[:8]}</h1><p>{paragraph}</p><div>{paragraph}</div>"
    lines = main_text(
        f"{MENU}{page.format(article)}{MENU}<div>2024</div>{BOILERPLATE_HTML}"
    )[0].split("\n")
    assert lines == [paragraph[:8], paragraph.strip(), paragraph.strip()]


@pytest.mark.parametrize(
    ("rule", "let_in"),
    [("length", SECOND_PARAGRAPH[:60]), ("links", "Go on"), ("stop words", KEYWORDS)],
)
def test_disabling_a_rule_keeps_the_block_it_filters(rule, let_in):
    page = f"<article>{BODY}<p>{KEYWORDS}</p><p><a href=x>Go on</a></p></article><footer>{SECOND_PARAGRAPH[:60]}</footer>"
    assert main_text(page)[0] == ARTICLE
    assert main_text(page, BlockRules(**RULES_OFF[rule]))[0] == f"{ARTICLE}\n{let_in}"


def reference_two_pass_extract(page: str, rules: BlockRules = BlockRules()) -> str:
    """Extract an English page's text with a naive two-pass classifier that scans both sides of each block."""
    blocks, labels = parse_blocks(page), []
    contexts = extraction.get_markup_contexts(blocks, rules)
    for block, context in zip(blocks, contexts):
        words, length = block.text.lower().split(), len(block.text) / context.lengths
        stop_density = (
            sum(word in rules.stop_words for word in words)
            / len(words)
            / context.stop_words
        )
        if block.link_density > rules.max_link_density * context.links:
            labels.append(False)
        elif length < rules.short_length:
            labels.append("short")
        elif stop_density < rules.low_stop_density:
            labels.append(False)
        else:
            labels.append(
                stop_density >= rules.high_stop_density
                and length >= rules.long_length
                or "doubtful"
            )

    def neighbour_is_content(index: int, step: int, previous_labels: list) -> bool:
        neighbour = index + step
        while 0 <= neighbour < len(previous_labels) and isinstance(
            previous_labels[neighbour], str
        ):
            neighbour += step
        if not 0 <= neighbour < len(previous_labels):
            return contexts[index].vouched
        return (
            previous_labels[neighbour]
            or contexts[index].vouched
            and not contexts[neighbour].vouched
        )

    for pending_label, tolerance in (("doubtful", 1), ("short", 0)):
        previous_labels = list(labels)
        for index in (
            index
            for index in reversed(range(len(blocks)))
            if previous_labels[index] == pending_label
        ):
            content_sides = [
                neighbour_is_content(index, step, previous_labels) for step in (-1, 1)
            ]
            if pending_label == "short" and blocks[index].rank < 7:
                is_headline = blocks[index].rank == 1 and contexts[index].vouched
                content_sides = [
                    content_sides[1]
                    or labels[index + 1 : index + 2] == [True]
                    or is_headline
                ] * 2
            labels[index] = sum(content_sides) >= contexts[index].good_sides - tolerance
    return "\n".join(block.text for block, label in zip(blocks, labels) if label)


PAGE_PARTS = [
    *(
        f"<p>{text}</p>"
        for text in (
            FIRST_PARAGRAPH,
            FIRST_PARAGRAPH[:100],
            KEYWORDS,
            "Short",
            "A <a href=x>link</a> in it",
        )
    ),
    *(
        MENU,
        "<h1>Title</h1>",
        "<h2>Part</h2>",
        '<div class="share-price">',
        '<div class="ad">',
    ),
    *(
        f"<{slash}{tag}>"
        for tag in ("div", "article", "main", "header", "aside", "form")
        for slash in ("", "/")
    ),
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(PAGE_PARTS), max_size=25),
    st.sampled_from(["div", "article", "body"]),
)
def test_matches_two_pass_reference(parts, tag):
    # Precede the keywords with a sentence so the page is detected as English.
    page = f"<{tag}>" + "".join(parts).replace(
        KEYWORDS, f"{FIRST_PARAGRAPH[:60]}</p><p>{KEYWORDS}"
    )
    assert main_text(page)[0] == reference_two_pass_extract(page)


def test_ambiguous_blocks_are_resolved_by_nearest_classified_neighbours():
    ambiguous = "This is a sentence of the middling kind, which is too short to be sure of on its own."

    def extract_lines(*blocks):
        return main_text("".join(f"<div>{block}</div>" for block in blocks))[0].split(
            "\n"
        )

    assert extract_lines(FIRST_PARAGRAPH, "One", "Two", SECOND_PARAGRAPH) == [
        FIRST_PARAGRAPH,
        "One",
        "Two",
        SECOND_PARAGRAPH,
    ]
    assert extract_lines(MENU, "One", FIRST_PARAGRAPH, "Two", MENU, "Three", MENU) == [
        FIRST_PARAGRAPH
    ]
    assert extract_lines(
        MENU, ambiguous, "One", FIRST_PARAGRAPH, KEYWORDS, SECOND_PARAGRAPH
    ) == [ambiguous, "One", FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    assert extract_lines(FIRST_PARAGRAPH, MENU, ambiguous, MENU) == [FIRST_PARAGRAPH]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> caf&eacute;\n &amp;lt;&#x20AC;&#8364;&nbsp;<b>bo</b>ld <a href=x>link</a>"
    page += '<br>on<br> <br>next<!-- no --><span class="ad">buy</span><p>a < b'
    assert main_text(page)[0] == "café &lt;€€ bold link on\nnext\na < b"
    assert (
        main_text("<article><b><p>one</b> block</p>two</p>three")[0]
        == "one block\ntwo\nthree"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![]-\"'= a9",
                "<p>",
                "</p>",
                "<article>",
                "<h2>",
                "<li>",
                "<script>",
                "<![",
                FIRST_PARAGRAPH,
            ]
        )
    )
)
def test_malformed_markup_produces_normalized_lines(parts):
    text, block_count, kept_count = main_text("".join(parts))
    assert kept_count <= block_count and text.splitlines() == [
        " ".join(line.split()) for line in text.splitlines() if line
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    expected_by_html = {
        None: "",
        "": "",
        MENU: "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        "<article>&#" + "9" * 5000 + ";": "�",
        "<div>" * 20_000 + FIRST_PARAGRAPH + "</span>" * 20_000: FIRST_PARAGRAPH,
        f"<p>{FIRST_PARAGRAPH}" * 30_000: "\n".join([FIRST_PARAGRAPH] * 30_000),
    }
    pages_df = spark.createDataFrame(
        [(source,) for source in [*expected_by_html, FIRST_PARAGRAPH]], "html string"
    )
    pages_df = pages_df.withColumn("text", F.lit(1))
    assert [row.text for row in extract_main_text(pages_df).drop("html").collect()] == [
        *expected_by_html.values(),
        FIRST_PARAGRAPH,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_sample_articles_without_shuffle(spark, sample_dir):
    expected = {}
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page.page_id] = (page.url, text, len(text))
    result_df = queries.extract_page_texts(spark, sample_dir)
    assert "Exchange" not in physical_plan(result_df)
    assert {row.page_id: row[1:] for row in result_df.collect()} == expected


def test_sample_precision_and_recall_without_semantic_markup(spark, sample_dir):
    extracted_count = 0
    expected_count = 0
    matched_count = 0
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        unmarked_html = re.sub(
            r'<(/?)(nav|article|footer|div class="ad")>', r"<\1div>", page.html
        )
        with_markup, without_markup = (
            Counter(main_text(source)[0].split())
            for source in (page.html, unmarked_html)
        )
        extracted_count += without_markup.total()
        expected_count += with_markup.total()
        matched_count += (with_markup & without_markup).total()
    assert (
        matched_count >= 0.98 * extracted_count
        and matched_count >= 0.85 * expected_count
    )
