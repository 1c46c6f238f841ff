"""Tests for main text extraction on synthetic HTML pages."""

from __future__ import annotations

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import documents, prose
from wardlake.llm.host_paths import extract_main_text
from wardlake.llm.html_outline import Outline
from wardlake.llm.queries import main_texts

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = "These are the words of a long remark. " * 9


def extract_article(page: str) -> str:
    outline = Outline(page)
    return outline.text_under(outline.best().path)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;amp;\n b&#233;&nbsp;&lt;p&gt; <b>bo</b>ld", "a &amp; bé <p> bold"),
        (
            "<ARTICLE><H1>a</H1><p><b>b<br><p>c<br>d<ul><li>e<li>f</ul>g</ARTICLE>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<title>t</title><p>a<script>x='</p><p>'</script><!-- <p>c --><style>p{}</style>b</p>",
            "ab",
        ),
        (
            "<p title='1 > 0'>1 < 2 <a href=/x/>so</a> on</div></p><p>cut <a href='",
            "1 < 2 so on\ncut",
        ),
        (
            f"<header>{LONG_TEXT}</header><main><p>a</p></main><aside>{LONG_TEXT}</aside><footer>{LONG_TEXT}</footer>",
            "a",
        ),
        (
            f"<article><p>a<div class='ad-slot'>{LONG_TEXT}</div><form>{LONG_TEXT}</form><p hidden>x<p>b</article>",
            "a\nb",
        ),
        (
            f"<div class=post><p>a</p></div><div id=comments><div class=text><p>{LONG_TEXT}</div></div>",
            "a",
        ),
        (
            "<article><header><h1>a</h1></header><div><p>b<span class=share>x</span>c</div></article>",
            "a\nbc",
        ),
        (
            f"<div class='has-sidebar'><p>{LONG_TEXT}</p><ul><li><a>one</a><li><a>two</a></ul></div>",
            LONG_TEXT.strip(),
        ),
        ("<form><nav>x</nav><article><h2 id=search>a</h2></article></form>", "a"),
        (
            f"<table><tr><td><a>one</a><br><a>two</a><td><p>a<p>{LONG_TEXT}<tr><td>legal</table>",
            f"a\n{LONG_TEXT.strip()}",
        ),
        (
            f"<nav>{LONG_TEXT}</nav><div role=contentinfo><div>{LONG_TEXT}</div></div>",
            "",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<form><nav>x</nav><div class=c2><h1>a</h1><p>b<p>c</div></form>", "a\nb\nc"),
        (
            "<div class='story comments-open'><h1>a</h1><p>b<p>c</div><div class=footer>d</div>",
            "a\nb\nc",
        ),
        ("<div class=modal><h1>x</h1><p>y<p>z</div><div class=c2><p>abc</div>", "abc"),
        ("<div><h1>a</h1><p>bb<p>cc</div><div><p>a bit longer</div>", "a\nbb\ncc"),
        (
            "<div class=c2><p>a</div><div>"
            + f"<div class=c4><b>Kim</b><div><p>{LONG_TEXT}</div></div>" * 3,
            "a",
        ),
        ("<pre><code>a <span class=comment># b</span></code></pre>", "a # b"),
        (
            "<p>a<button><div>x</div></button><p>b<object>x</object><canvas>x</canvas>",
            "a\nb",
        ),
    ],
    ids=range(20),
)
def test_extracts_article_from_single_page(page, text):
    assert extract_article(page) == text


@pytest.mark.parametrize(
    "part",
    [
        "<div class=v>one<br>two<br>three</div>",
        "<table><tr><td>one<p>two<p>three</table>",
        "<div class=v><div class=subTitle>one</div><p>two<p>three</div>",
        "<div class=v><h2>one</h2><p>two<p>three</div>",
        "<ul class=v><li>one<li>two<li>three</ul>",
    ],
)
def test_repeated_article_sections_are_not_a_comment_thread(part):
    assert not Outline(f"<div><h1>a</h1><p>b</p>{part * 4}</div>").threads


def test_blocks_directly_after_headline_are_not_a_comment_thread():
    assert not Outline(
        "<p>a</p><h1>b</h1>" + f"<div class=v><p>one<p>{LONG_TEXT}</div>" * 4
    ).threads


def test_host_consensus_overrides_page_heuristic_for_short_articles(splitting_spark):
    rng = random.Random(19)
    notice = "<div class=k9>The same words on every page.</div>"
    articles = [prose(rng, n_words) for n_words in [80] * 12 + [3, 0]]

    def make_page(index: int, article: str) -> str:
        templates = (
            f"<section>{article}</section>",
            f"<div class='p-{index} zz'><p>{article}</p>{notice}</div>",
        )
        return f"<div class=qq><p>{prose(rng, 30)}</p></div>{templates[index % 2]}"

    hosts = "a.example", "WWW.A.example", "a.example:8080"
    rows = [
        (i, f"https://{hosts[i % 3]}/{i}", make_page(i, text))
        for i, text in enumerate(articles)
    ]
    # Duplicates of an outlier page count as a single vote, however many there are.
    rows += [(12, "https://a.example/again", rows[12][2])] * 40
    result = extract_main_text(documents(splitting_spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text", "by_consensus"
    )
    assert extract_article(rows[12][2]) != articles[12]
    assert_same_rows(
        result, [(page_id, articles[page_id], True) for page_id, _, _ in rows]
    )


def test_handles_templates_without_semantic_class_names(spark):
    menu = "<a href=/>one</a> <a href=/>two</a>"
    advert = "<div class=u5>{other} <a href=/>{other}</a></div>"
    templates = {
        "cryptic": f"{menu}<div class=c2><h1>{{title}}</h1>{{body}}{advert}</div><div class=c3>{{talk}}",
        "table": f"<table><tr><td>{menu}<td><h1>{{title}}</h1>{{body}}<p class=n>{{notice}}<td>{{talk}}</table>",
        "split": "<div class=w><h1>{title}</h1><div class=b>{body}</div><ol class=r><li>{talk}</ol></div>",
    }
    rng, rows, expected = random.Random(21), [], []
    for page_id, (host, template) in enumerate(list(templates.items()) * 20):
        title, *blocks = (
            prose(rng, rng.randint(5, 60)) for _ in range(rng.randint(2, 12))
        )
        body = "".join(f"<p>{block}</p>" for block in blocks)
        comment = f"<p>{prose(rng, rng.randint(5, 150))}"
        notice = rng.choice(["Mind the rules.", "Thanks for reading."])
        page = template.format(
            title=title, body=body, talk=comment, other=prose(rng, 4), notice=notice
        )
        rows.append((page_id, f"http://{host}.example/{page_id}", page))
        expected.append((page_id, "\n".join([title, *blocks])))
    assert_same_rows(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_excludes_comments_and_boilerplate_longer_than_article(spark):
    rng, rows, expected = random.Random(23), [], []
    templates = {
        "thread-inside": "<div class=a1><h1>{title}</h1>{body}<div class=a2><h3>{other}</h3>{thread}</div></div>",
        "thread-beside": "<div class=b1><h2>{title}</h2>{body}</div><div class=b2>{thread}</div>",
        "rare-box": "<div class=c1><h2>{title}</h2>{body}</div>{rare}",
        "terms": f"<div class=d1><p>{LONG_TEXT * 20}</div><div class=d2><h2>{{title}}</h2>{{body}}</div><p>{{other}}",
        "misnamed": "<div class='sidebar-left'><div class='text ad-free'><h1>{title}</h1>{body}</div></div>",
        "sections": "<div class=f1><div class=f2><h1>{title}</h1></div><div class=f3>{sections}</div></div>",
    }
    for page_id, (host, template) in enumerate(list(templates.items()) * 20):
        title, *blocks = prose(rng, 5), *(
            prose(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 6))
        )
        first, *rest = (f"<p>{block}</p>" for block in blocks)
        comments = (
            f"<div class=z><b>{prose(rng, 2)}</b><p>{prose(rng, 300)}</div>"
            for _ in range(rng.randint(1, 5))
        )
        page = template.format(
            title=title,
            body=first + "".join(rest),
            sections=f"<section>{first}</section><section>{''.join(rest)}</section>",
            thread="".join(comments),
            rare=(
                f"<div class=c2><p>{prose(rng, 2000)}</div>" if page_id % 5 == 0 else ""
            ),
            other=prose(rng, 3),
        )
        rows.append((page_id, f"http://{host}.example/{page_id}", page))
        expected.append((page_id, "\n".join([title, *blocks])))
    assert_same_rows(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_keeps_headline_when_pages_differ_only_in_ads(spark):
    rows = [
        (
            i,
            "http://a/",
            f"<div class=u>offer {i}</div><article><h1>a</h1><p>{LONG_TEXT}",
        )
        for i in range(6)
    ]
    assert_same_rows(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA)).select("text"),
        [(f"a\n{LONG_TEXT.strip()}",)] * 6,
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    large_text = prose(random.Random(20), 300_000)
    rows = [
        (1, None, "<p>🙂é"),
        (None, "no url", None),
        *[(2, "http://a/", "")] * 2,
        (3, "", f"<p>{large_text}"),
    ]
    expected = [
        (1, None, "🙂é", 2),
        (None, "no url", "", 0),
        *[(2, "http://a/", "", 0)] * 2,
        (3, "", large_text, len(large_text)),
    ]
    assert_same_rows(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA)).drop(
            "path", "by_consensus"
        ),
        expected,
    )
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0


def test_query_returns_article_text_blocks(spark, medium_dir):
    expected = []
    for page in collect_records(pq.read_table(f"{medium_dir}/pages.parquet")):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(
        main_texts(spark, medium_dir).select("page_id", "url", "text", "n_chars"),
        expected,
    )
