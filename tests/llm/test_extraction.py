"""Tests for main-text extraction on synthetic sites."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from dishledger.llm.extraction import lcs_mask, extract_main_text
from dishledger.llm.html_lines import Zone, parse_page_lines
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def test_lcs_mask_selects_longest_common_subsequence():
    @cache
    def lcs_length(left: tuple, right: tuple) -> int:
        if not left or not right:
            return 0
        aligned_length = lcs_length(left[1:], right[1:]) + (left[0] == right[0])
        return max(
            lcs_length(left[1:], right), lcs_length(left, right[1:]), aligned_length
        )

    rng = random.Random(0)
    for _ in range(400):
        left, right = (
            np.array(rng.choices(range(5), k=rng.randrange(12)), int) for _ in range(2)
        )
        lcs, right_iter = left[lcs_mask(left, right)], iter(right)
        assert len(lcs) == lcs_length(tuple(left), tuple(right)) and all(
            item in right_iter for item in lcs
        )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;p&gt; &amp;amp; &#233;&copy;<br>e",
            ["a bc d", "<p> &amp; é©", "e"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>c</p> -->a<p hidden>h</p>',
            ["a"],
        ),
        (
            "<ul><li>a<li class=ad>b<li>c</ul><p>d <span class='ad-slot'>buy</span> e</p>",
            ["a", "c", "d e"],
        ),
        (
            "<header>h</header><nav>n</nav><div class='has-sidebar'>a</div><form>f</form><aside>s</aside>",
            ["a"],
        ),
        (
            "<div><a href=x>m</a> | <a href=y>n</a></div><p>see <a href=z>this</a></p></span></div>",
            ["see this"],
        ),
        (
            "<article><header><h1>t</h1></header>a<div id=comments><article>c</article></div></article>",
            ["t", "a"],
        ),
    ],
)
def test_parser_separates_content_from_boilerplate(html, expected):
    assert [
        line.text for line in parse_page_lines(html) if line.zone != Zone.FURNITURE
    ] == expected


@pytest.mark.parametrize("pages_per_task", [1, 1000])
def test_page_diffing_removes_templates_without_markup_hints(spark, pages_per_task):
    pages, expected = [], []
    for page_id in range(24):
        host = f"site{page_id % 3}.example"
        section = ["news", "sport"][page_id % 2]
        article = [
            " ".join(generate_text(10 * page_id + line, 15).split())
            for line in range(3)
        ]
        lines = [
            f"Welcome to {host}",
            f"All about {section}",
            article[0],
            "Subscribe now",
            *article[1:],
            "Imprint",
        ]
        url = f"{['http', 'https'][page_id % 4 // 2]}://{host.upper() if page_id % 5 else host}/{section}/{page_id}"
        pages.append((page_id, url, "".join(f"<div>{line}</div>" for line in lines)))
        expected.append((page_id, url, "\n".join(article), 7, 4))
    assert (
        sorted(
            extract_main_text(
                spark.createDataFrame(pages, SCHEMA), pages_per_task
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("pages_per_task", [2, 1000])
def test_removes_template_from_short_articles_and_consecutive_duplicates(
    spark, pages_per_task
):
    template = [
        f"Line {line} of the template that all pages of the site have"
        for line in range(45)
    ]
    story_a, story_b = (
        [f"Paragraph {line} of the long story about {topic}" for line in range(20)]
        for topic in "AB"
    )
    sites = {
        "short": [[f"Brief note {number}"] for number in (0, 1, 1, 1, 2, 3)],
        "copies": [story_a] * 9 + [story_b],
        "near": [story_b] + [[*story_a, f"Seen {number} times"] for number in range(9)],
    }
    cases = [
        (f"http://{host}.example/{i:02}", body)
        for host, site in sites.items()
        for i, body in enumerate(site)
    ]
    pages = [
        (i, url, "<p>".join(template[:30] + body + template[30:]))
        for i, (url, body) in enumerate(cases)
    ]
    actual = (
        extract_main_text(spark.createDataFrame(pages, SCHEMA), pages_per_task)
        .select("url", "text")
        .collect()
    )
    assert sorted(actual) == sorted((url, "\n".join(body)) for url, body in cases)


def test_misleading_markup_can_be_ignored(spark):
    pages = [
        (i, f"http://a.example/{i}", f"<form><p>Menu<p>The story of page {i}</form>")
        for i in range(3)
    ]
    actual = (
        extract_main_text(spark.createDataFrame(pages, SCHEMA), use_markup=False)
        .select("text")
        .collect()
    )
    assert sorted(actual) == [(f"The story of page {i}",) for i in range(3)]


def test_handles_article_tags_duplicates_and_edge_cases(spark):
    def make_article_html(label: str) -> str:
        return f"<p>top {label}<article><h1>News</h1><p>Usual opening<p>{label} story<div><p>Tell a friend</div></article>"

    long_page_lines = list(map(str, range(50_000)))
    cases = [
        (
            1,
            "http://a.example/1",
            make_article_html("First"),
            "News\nUsual opening\nFirst story",
        ),
        (
            2,
            "http://a.example/2",
            make_article_html("Second"),
            "News\nUsual opening\nSecond story",
        ),
        (3, "http://b.example/x", "<p>the same page</p>", "the same page"),
        (3, "http://b.example/x", "<p>the same page</p>", "the same page"),
        (4, "http://b.example/x#top", "<p>the same page</p>", "the same page"),
        (
            5,
            "http://c.example/",
            "<nav>menu</nav><p>the same page</p><p>alone</p>",
            "the same page\nalone",
        ),
        (6, None, "<p>both</p><p>one</p>", "both\none"),
        (None, None, "<p>both</p><p>two</p>", "both\ntwo"),
        (7, "http://d.example/1", None, ""),
        (8, "http://d.example/2", "", ""),
        (9, "::: not a url\n", "<div>" * 5000 + "deep <", "deep <"),
        (
            10,
            "http://e.example/1",
            "<p>".join(["banner", *long_page_lines]),
            "\n".join(long_page_lines),
        ),
        (11, "http://e.example/2", "<p>banner<p>short", "short"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], SCHEMA)
    )
    actual = Counter(row[:3] for row in extract_main_text(pages_df).collect())
    assert actual == Counter((page_id, url, text) for page_id, url, _, text in cases)
