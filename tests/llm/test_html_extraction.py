"""Tests for article extraction and boilerplate removal, with and without semantic markup. All pages are synthetic."""

import re
from html import unescape
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from stayledger.llm import queries
from stayledger.llm.html_extraction import extract_main_text
from stayledger.llm.html_outline import parse_outline
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import random_prose, table

SCHEMA = "url string, html string, expected string"
BOILERPLATE_NOTICE = (
    "All our texts are offered without any warranty, and may change at any time without further notice. "
    * 3
)

# The boilerplate in these templates is detectable only because it repeats across the site.
NON_SEMANTIC_TEMPLATES = [
    "<div>Home News Contact</div><div><h1>{title}</h1>{body}</div><div><p>{notice}</p></div>",
    "<table><tr><td>Start<br>About<td><h1>{title}</h1>{body}<tr><td>{notice}</table>",
    "<article><h1>{title}</h1>{body}<div class=x7><p>{notice}</p></div></article>",
]
# Here the boilerplate differs on every page, so it is detectable only from the markup.
SEMANTIC_TEMPLATES = [
    "<header><h1>{other}</h1></header><div>{other}</div><main><article><header><h1>{title}</h1></header>{body}"
    "<aside>{other}</aside><footer>{other}</footer></article>"
    "<section id=comments><article><p>{other}</article></section></main>",
    "<form><div class='page has-sidebar'><div id=topMenu>{other}</div><div><h1>{title}</h1>{body}</div>"
    "<ul><li><a href=/1>{other}</a></ul><div class=comment-list><p>{other} {other}</div></div></form>",
    "<div role=dialog>{other}</div><h1>{title}</h1><main>{body}<form><p>{other}</form><p hidden>{other}</main>",
]


def make_site_pages(
    host: str, template: str, page_count: int
) -> list[tuple[str, str, str]]:
    rng, rows = Random(host), []
    for i in range(page_count):
        title, *paragraphs = (
            random_prose(rng, rng.randint(1, 4)) for _ in range(rng.randint(3, 6))
        )
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>"
        html = template.format(
            title=title,
            body=body,
            notice=BOILERPLATE_NOTICE,
            other=random_prose(rng, 6),
        )
        rows.append((f"https://{host}/{i}", html, "\n".join([title, *paragraphs])))
    return rows


@pytest.mark.parametrize("huge", [False, True])
def test_extracts_main_text_from_all_templates_and_edge_cases(request, spark, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    sites = [
        *product(NON_SEMANTIC_TEMPLATES, (2, 40)),
        *product(SEMANTIC_TEMPLATES, (1, 9)),
    ]
    rows = [
        row
        for i, (template, page_count) in enumerate(sites)
        for row in make_site_pages(f"site{i}", template, page_count)
    ]
    ((url, html, text),) = make_site_pages("copies", SEMANTIC_TEMPLATES[0], 1)
    rows += [(url, html, text)] * 3 + [
        (url, f"<!-- {i} -->{html}", text) for i in range(5)
    ]
    long_text = random_prose(Random(1), 20_000)
    rows += [(None, None, ""), ("", "", ""), ("x://a", "<nav>Only a menu</nav>", "")]
    rows += [
        ("x://b", "Bare text", "Bare text"),
        ("x://c", "<div>" * 3_000 + long_text, long_text),
    ]
    pages_df = table(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["text", "site", "blocks"], F.lit(1))
    )
    actual = collect_rows(extract_main_text(pages_df).select("url", "text", "expected"))
    assert len(actual) == len(rows)
    assert not [url for url, text, expected in actual if text != expected]


def test_page_texts_query_extracts_sample_articles(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_rows(queries.read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(collect_rows(queries.page_texts(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P> a\n\t<B>b</B>c &amp;lt; &#233;&eacute; </P>d", ["a bc &lt; éé", "d"]),
        (
            '<script>x="</p>"</script><style>p{}</style><title>t</title><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div>d<br>e", ["a", "b", "c", "d", "e"]),
        (
            "<p>a <button>b</button><span class=ad><span>c</span>d</span><svg/>e</p>",
            ["a e"],
        ),
        (
            "<body class=nav>a<pre>b <span class=comment># c</span></pre>",
            ["a", "b # c"],
        ),
        ("a<script>never closed", ["a"]),
    ],
)
def test_parses_text_blocks_from_irregular_html(html, blocks):
    assert [text for _, text, _ in parse_outline(html).blocks] == blocks
