"""Tests for template inference and text extraction on synthetic sites with known articles."""

import random
import time

import pytest

from rainfare.llm.html_extraction import (
    check_nesting,
    infer_templates,
    extract_main_text,
)
from rainfare.llm.markup import Page
from rainfare.llm.slots import Layout, Template
from tests.llm.support import collect_sorted, prose
from tests.support import table

COOKIE_NOTICE = (
    "We and our partners store small files on your device in order to improve this site. "
    * 9
)
SITE_TEMPLATES = {
    "semantic.test": """<header><h1>The Site</h1>{menu}</header><main><article><header>{h1}
        <p>By {name}</p></header>{first}<div class="adBox">{ad}</div>{rest}<footer>{name}</footer>
        </article><section id="comments">{comments}</section></main><aside>{ad}</aside>""",
    "coded.test": """<div class="xq">{notice}</div><div class="zk">{menu}</div><div class="wv">
        <div class="pl">{h1}<div class="mt">{name}</div>{first}<p>Tell a friend!</p>
        <div class="rr">{ad}</div>{rest}</div><div class="uj">{comments}</div></div>
        <div class="fe">Made by {name}</div>""",
    "tables.test": """<table><tr><td>{notice}<tr><td>{menu}<td>{h1}{first}{rest}<td>{ad}
        <tr><td>{comments}</table>""",
    "bare.test": """<form><div>{menu}</div><div>{h1}<div>{first}{rest}</div><div>{comments}</div>
        </div><div>{notice}</div></form>""",
}


def extract_article_text(html):
    return "\n\n".join(block.text for block in Layout(Page(html)).article(Template()))


def generate_page(rng, host):
    blocks = [prose(rng, 5)]
    blocks += [prose(rng, rng.randint(8, 60)) for _ in range(rng.randint(2, 8))]
    if rng.random() < 0.3:
        blocks.append("A line that many articles quote.")
    comment = '<div class="kc"><div class="au">{}</div><p>{}</p></div>'
    html = SITE_TEMPLATES[host].format(
        h1=f"<h1>{blocks[0]}</h1>",
        first=f"<p>{blocks[1]}</p>",
        rest="".join(
            rng.choice(["<p>{}", "<ul><li>{}</ul>"]).format(b) for b in blocks[2:]
        ),
        menu="<ul>"
        + "".join(f"<li><a href=/>{prose(rng, 2)}</a>" for _ in range(6))
        + "</ul>",
        comments="".join(
            comment.format(prose(rng, 1), prose(rng, 25)) for _ in blocks[::3]
        ),
        name=prose(rng, 2),
        ad=prose(rng, 7),
        notice=COOKIE_NOTICE,
    )
    return f"<!DOCTYPE html><html><head><title>{host}</title><body>{html}", "\n\n".join(
        blocks
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<P>a\n\t b<p>c<B>d</B> e<br>f<br> <br>g", "a b\n\ncd e f\n\ng"),
        ("<p>&lt;b&gt; &amp;amp; &#x6771;&#233; &copy &am", "<b> &amp; 東é © &am"),
        (f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000};", "A \ufffd"),
        ('<p title="a>b">x<script>"</p>"</script><!-- <p>no -->y</div>', "xy"),
        ("<p>x</p><p hidden>no</p><style>p{}", "x"),
        ("<nav>menu</nav><article></article><footer>fine print</footer>", ""),
        (
            "<div><p>x y z<ul><li><a href=a>one</a><li><a href=b>two</a></ul></div>",
            "x y z",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert extract_article_text(html) == text


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a ", '<p a="', "<!--", "</div>", "<svg>", "&#1"]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_article_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_equivalence_classes_must_be_ordered_and_nested():
    members = {pair[i]: (pair[0], i, 2) for pair in (b"()", b"[]") for i in (0, 1)}
    assert check_nesting(b"([x][])", members) == (
        set(),
        {ord("("): 0, ord("["): ord("(")},
    )
    assert check_nesting(b"([)]", members)[0] == {ord("[")}
    assert check_nesting(b")([]", members)[0] == {ord("(")}


def test_template_extraction_returns_exact_article_text(spark, no_broadcast):
    rng = random.Random(16)
    samples = [
        (host, *generate_page(rng, host)) for host in SITE_TEMPLATES for _ in range(25)
    ]
    rows = [
        (f"https://{host.title()}:80/{rng.random()}", html, text)
        for host, html, text in samples
    ]
    rows += [("http://copies.test/", *samples[0][1:])] * 4
    rows += [(None, *samples[1][1:]), ("not a url", "<p>alone", "alone")]
    rows += [("http://coded.test", None, "")]
    page_rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(rows)]
    pages = table(spark, "page_id bigint, url string, html string", page_rows).coalesce(
        2
    )
    result = collect_sorted(
        extract_main_text(pages.selectExpr("*", "0 AS text", "1 AS _host")), "page_id"
    )
    assert [(row["text"], row["n_chars"], row["_host"]) for row in result] == [
        (text, len(text), 1) for *_, text in rows
    ]
    # This site's markup does not identify its boilerplate, so removing it requires the template.
    assert all(
        extract_article_text(html) != text
        for host, html, text in samples
        if host == "coded.test"
    )


def test_template_nests_repeated_class_under_fixed_class(spark):
    rows = [
        (
            "http://a.test/",
            f"<div><h2>Fares</h2>{''.join(f'<p>{n} {k}' for k in range(n))}</div>",
        )
        for n in (1, 2, 4)
    ]
    template = infer_templates(table(spark, "url string, html string", rows)).collect()
    div_open, *fixed_tokens, p_open, _, p_close, div_close = Page(rows[0][1]).tokens
    assert sorted((row.parent_id, row.place, row.token) for row in template) == [
        *(
            (0, i, token)
            for i, token in enumerate([div_open, *fixed_tokens, div_close])
        ),
        (div_open, 0, p_open),
        (div_open, 1, p_close),
    ]
    assert [row.slot_chars for row in template if row.token == div_open] == [7.0]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            '<p>a <span class="inlineAd">buy <span>it</span> <a href=/>now</a></span> b',
            "a b",
        ),
        ('<p>a<i hidden>x</i><b style="display: none">y<br><br>z</b>b', "ab"),
        ('<p>a <a class="sponsored" href=/>never closed<p>b', "a\n\nb"),
        ('<p>a <span class="ad"/> <img class="ad"> b', "a b"),
        ("<p>a <script src=/js/>track()</script> b", "a b"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
    ],
)
def test_skips_inline_ads_and_hidden_text(html, text):
    assert extract_article_text(html) == text


SPLIT_ARTICLE_TEMPLATES = [
    "<div>{h1}<div class=lead><p>{lead}</div><div class=body>{body}</div>{other}</div>",
    "<div><div class=lead>{h1}<p>{lead}</div>{other}<div class=body>{body}</div></div>",
    "<div>{h1}<div class=lead><p>{lead}</div><div class=body><div class=x>{body}</div></div></div>",
]


def generate_split_article_page(rng, layout, n_paragraphs):
    blocks = [prose(rng, 5), *(prose(rng, 20) for _ in range(1 + n_paragraphs))]
    comment = (
        f"<div class=kc><div class=au>{prose(rng, 1)}</div><p>{prose(rng, 9)}</div>"
    )
    boilerplate = f"""<div class=sidebar><p>{prose(rng, 20)}</div>
        <div class=uj>{comment * rng.randint(1, 3)}</div>
        <div class=zk><p>More{f"<p><a href=/>{prose(rng, 6)}</a>" * 3}</div>"""
    body = "".join(f"<p>{block}" for block in blocks[2:])
    html = layout.format(
        h1=f"<h1>{blocks[0]}</h1>", lead=blocks[1], body=body, other=boilerplate
    )
    return html, "\n\n".join(blocks)


@pytest.mark.parametrize("paragraphs", [2, 30])
@pytest.mark.parametrize("layout", SPLIT_ARTICLE_TEMPLATES)
def test_extracts_both_lead_and_body(layout, paragraphs):
    html, text = generate_split_article_page(random.Random(19), layout, paragraphs)
    assert extract_article_text(html) == text


def test_template_does_not_treat_short_lead_as_boilerplate(spark):
    rng = random.Random(20)
    rows = [
        (
            f"http://split{site_id}.test/{page_id}",
            *generate_split_article_page(rng, layout, 30),
        )
        for site_id, layout in enumerate(SPLIT_ARTICLE_TEMPLATES)
        for page_id in range(6)
    ]
    pages = table(spark, "url string, html string, article string", rows).coalesce(2)
    result = collect_sorted(extract_main_text(pages), "url")
    assert [row["text"] for row in result] == [text for *_, text in rows]
