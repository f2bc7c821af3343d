"""Test main text extraction on synthetic HTML pages."""

import re
from html import unescape
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_by_id, documents
from tillwatch.llm.html_text import extract_main_text, extract_page_text

PROSE = (
    "The ferry leaves at dawn and it is the only way to reach the island in winter, so most of "
    "the people who work on the mainland have learned to keep an eye on the weather."
)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'
KEYWORDS = "ferry island winter tickets timetable harbour weather forecast mainland cheap deals"


def test_classifies_blocks_by_content_and_context_without_semantic_markup():
    page = f"""<div>Sign in</div>{LINKS}<h2>Crossing</h2><p>{PROSE}</p><p>Quite so.</p>
        <p>{PROSE}</p><p>{PROSE[:80]}</p><div>Print</div>{LINKS}<p>{PROSE[:90]}</p>
        <div>{KEYWORDS}</div><div>&copy; {PROSE}</div>"""
    expected = ["Crossing", PROSE, "Quite so.", PROSE, PROSE[:80].strip()]
    assert extract_page_text(page).split("\n") == expected


def test_keeps_short_article_blocks_and_removes_boilerplate():
    page = f"""<html><head><title>Tab</title><style>p {{}}</style><script>x = "</p>"</script>
        <body class="has-sidebar"><form><header><h1>Site</h1></header><nav>{LINKS}</nav>
        <div class="cookie-notice">{PROSE}</div><div class="page with-sidebar"><article>
        <header><h1><a href="#">Fish &amp; chips</a></h1><p>Posted today</header>
        <p><b>Bold<br>and   un<i>closed</i>&nbsp;&#x1F600;<br><p class="ad">Buy<p>{KEYWORDS}
        <!-- <p>old</p> --><aside>{PROSE}</aside><p>Yes.<p>Yes.<span hidden>No.</span>
        <p>{PROSE}</p>{LINKS}<p>More stories</p>{LINKS}<p>One<br><br>Two<button>Like</button></p>
        <form><label>Your mail</label></form>
        <section id="comments"><article><p>{PROSE}</p></article></section></article></div>
        <div>{PROSE}</div></form><footer>{PROSE}"""
    expected = [
        "Fish & chips",
        "Bold and unclosed 😀",
        KEYWORDS,
        "Yes.",
        "Yes.",
        PROSE,
        "One",
        "Two",
    ]
    assert extract_page_text(page).split("\n") == expected


def test_keeps_short_paragraphs_next_to_prose_without_semantic_markup():
    page = f"""<div><div>Sign in</div>{LINKS}<div><h1>Crossing</h1><p>Brief.</p><p>{PROSE}</p>
        <p>{KEYWORDS}</p><p>The end.</p></div><div><p>Advertisement</p></div></div>"""
    assert extract_page_text(page).split("\n") == [
        "Crossing",
        "Brief.",
        PROSE,
        KEYWORDS,
        "The end.",
    ]


def test_applies_block_rules_to_prose_outside_content_element():
    page = f"<main><p>Hi</p><article>{PROSE}</article><p>{PROSE}</p></main>"
    assert extract_page_text(page).split("\n") == ["Hi", PROSE, PROSE]
    page = f"<p>{PROSE}</p><main><p>Hi</p><p>{PROSE}</p></main>"
    assert extract_page_text(page).split("\n") == [PROSE, "Hi", PROSE]


def test_prefers_article_over_enclosing_main_element():
    assert (
        extract_page_text(
            f"<main><p>Hi</p><article>{PROSE}</article><p>{KEYWORDS}</p></main>"
        )
        == PROSE
    )


@pytest.mark.parametrize(
    ("tag", "teaser"), [("h1", "Read next"), ("p", f"Next: {PROSE}")]
)
def test_keeps_plain_div_content_when_teaser_has_title_or_prose(tag, teaser):
    page = f"<div><p>{PROSE}<p>The end.</div>{LINKS}<article><{tag}>{teaser}</{tag}></article>"
    assert extract_page_text(page).split("\n") == [PROSE, "The end.", teaser]


def test_removes_in_article_ads_and_notices_without_css_class():
    page = f"""<article><div>Advertisement</div><h1>Crossing</h1><p>{PROSE}</p>
        <div>{KEYWORDS}</div><p>{PROSE}</p><div>Sign up today</div></article>"""
    assert extract_page_text(page).split("\n") == ["Crossing", PROSE, PROSE]


def test_keeps_article_without_known_stop_words():
    page = (
        f"<div>Sign in</div><article><h1>Crossing</h1><div>{KEYWORDS}</div></article>"
    )
    assert extract_page_text(page).split("\n") == ["Crossing", KEYWORDS]


def test_prefers_prose_over_teaser_in_article_element():
    assert (
        extract_page_text(f"<div>{PROSE}</div>{LINKS}<article>Read next</article>")
        == PROSE
    )


def test_keeps_tables_code_and_short_sections_in_article():
    page = f"""<article><p>{PROSE}</p><table><tr><td>Mon<td>6:10</table>
        <div><pre>sail(dawn)</pre></div><div><p>{KEYWORDS}</div><section>The end.</section>"""
    assert extract_page_text(page).split("\n") == [
        PROSE,
        "Mon",
        "6:10",
        "sail(dawn)",
        KEYWORDS,
        "The end.",
    ]


@pytest.mark.parametrize(
    ("title", "comment"),
    [
        ("<h1>Crossing</h1>", "<p>{0}"),
        ("", "<p>{0}"),
        ("", "<div><p>{0}</div>"),
        (
            "",
            "<section><h2>4 Comments</h2><p>{0}<p>{0}<p>{0}<article>{0}</article></section>",
        ),
    ],
)
def test_removes_trailing_comments_without_css_class(title, comment):
    page = (
        f"<article>{title}<p>{PROSE}</p></article>{comment.format('I agree. ' + PROSE)}"
    )
    assert extract_page_text(page).removeprefix("Crossing\n") == PROSE


def test_keeps_long_content_after_full_teaser_article():
    page = f"<article><h1>Also</h1><p>{PROSE}</article><div>{f'<p>{PROSE}' * 3}</div>"
    assert extract_page_text(page).split("\n") == ["Also", *[PROSE] * 4]


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="content-sidebar-wrap">',
        '<div class="layout-sidebar"><article>',
        '<article class="post share-enabled">',
        '<article><section id="social-history">',
        '<div class="header-fixed"><form>',
    ],
)
def test_keeps_prose_despite_boilerplate_keyword_in_wrapper_class(opening):
    page = f"""{opening}<h1>Crossing</h1><p>{PROSE}<p>Yes.<div class="share-this"><p>Tell all</div>
        <div class="sidebar-left"><p>{PROSE}</div><div class="comment-body"><p>{PROSE}</div>"""
    assert extract_page_text(page).split("\n") == ["Crossing", PROSE, "Yes."]


def test_keeps_topics_named_like_boilerplate_and_removes_link_list_heading():
    page = f"""<div class="ad-free"><article><section id="related-work">
        <h2 id="cookies">Cookies</h2><p>{PROSE}</section><div><h3>Pass it on</h3>{LINKS}"""
    assert extract_page_text(page).split("\n") == ["Cookies", PROSE]


def test_random_block_sequences_match_two_pass_reference():
    texts = {
        "good": PROSE,
        "near": PROSE[:91],
        "short": "Yes.",
        "bad": KEYWORDS,
        "link": PROSE,
    }
    rng = Random(2)

    def check_neighbours(labels, pos):
        sides = (labels[:pos][::-1], labels[pos + 1 :])
        return [
            next((k == "good" for k in side if k in ("good", "bad")), False)
            for side in sides
        ]

    for _ in range(500):
        block_types = rng.choices(list(texts), k=rng.randrange(12))
        labels = [block_type.replace("link", "bad") for block_type in block_types]
        promotable = [
            any(check_neighbours(labels, n)) or "good" not in labels
            for n in range(len(labels))
        ]
        labels = [
            ("good" if promote else "bad") if k == "near" else k
            for k, promote in zip(labels, promotable)
        ]
        expected = [
            f"{texts[block_types[n]]} {n}"
            for n, label in enumerate(labels)
            if label == "good"
            or (label == "short" and all(check_neighbours(labels, n)))
        ]
        tags = ["a" if block_type == "link" else "b" for block_type in block_types]
        blocks = (
            f"<p><{t}>{texts[k]} {n}</{t}>"
            for n, (k, t) in enumerate(zip(block_types, tags))
        )
        assert extract_page_text("".join(blocks)).split() == " ".join(expected).split()


def test_extracts_sample_articles_with_and_without_semantic_markup(sample_dir):
    for page in pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist():
        parts = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (
            " ".join(unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        plain_page = re.sub(
            r'(</?)(?:nav|article|footer|div class="ad")>', r"\1div>", page
        )
        assert (
            extract_page_text(page)
            == extract_page_text(plain_page)
            == "\n".join(filter(None, lines))
        )


@pytest.mark.parametrize(
    "broken", ["<![x[", "</div></p>", "<", "<a href='", "&#99999999999;<!--"]
)
def test_extracts_text_before_malformed_markup(broken):
    assert extract_page_text(f"<p>{PROSE}</p>{broken}") == PROSE


def test_handles_edge_case_deeply_nested_and_long_pages(spark):
    cases = {None: "", "": "", LINKS: "", PROSE: PROSE, "<div>" * 50_000 + PROSE: PROSE}
    cases[f"<p>{PROSE}" * 5000] = "\n".join([PROSE] * 5000)
    cases[f"<p>{PROSE}</p><p>&#{'9' * 5000};"] = PROSE
    pages_df = documents(spark, [*cases, PROSE], "result").withColumnRenamed(
        "text", "html"
    )
    extracted_df = extract_main_text(pages_df.selectExpr("*", "1 AS text"))
    assert collect_by_id(extracted_df, "text", "result") == [
        (t, "kept") for t in [*cases.values(), PROSE]
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
