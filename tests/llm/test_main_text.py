import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quire.llm.html_blocks import Page
from quire.llm.main_text import extract_main_text, build_suffix_array
from tests.llm.corpora import documents, sort_rows, collect_sorted_columns, prose

PAGES_SCHEMA = "page_id long, url string, html string"
PROSE = prose(random.Random(0), 40)


def make_site_pages(rng, host, n_pages, marked):
    """Yield synthetic (url, html, article text) tuples. Tag and attribute names identify the article only if ``marked``."""
    menu, notice, footer, shared_quote = (prose(rng, 12) for _ in range(4))
    for page_number in range(n_pages):
        blocks = [
            prose(rng, 6),
            prose(rng, 60),
            *[shared_quote] * (page_number % 7 == 0),
            prose(rng, 2),
            prose(rng, 30),
        ]
        body = f"<h1>{blocks[0]}</h1><div>{notice}</div>" + "".join(
            f"<p>{block}" for block in blocks[1:]
        )
        advert, comment = prose(rng, 9), prose(rng, 9)
        if page_number == 11:
            blocks, body = [], ""
        elif not marked:
            body = f"<div class=k>{advert}</div><div class=m>{body}</div><div class=q><div><p>{comment}</div></div>"
        else:
            body = f'<div class="ad-slot">{advert}</div><article>{body}<ol id=comments><li>{comment}</ol></article>'
        html = f"<body><div>{menu}</div><div>{body}</div><div><p>Share</p></div><div>{footer} page {page_number}</div>"
        yield f"https://{host}/{page_number}", html, "\n".join(blocks)


def check_main_text(spark, cases, **options):
    pages_df = documents(
        spark,
        [(i or None, url, html) for i, (url, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    expected = [(i or None, text) for i, (_, _, text) in enumerate(cases)]
    assert collect_sorted_columns(
        extract_main_text(pages_df, **options), "page_id", "text"
    ) == sort_rows(expected)


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffix_array_is_sorted(symbols, depth):
    positions, _ = build_suffix_array(np.array(symbols, np.int64), depth)
    assert positions.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + depth]
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;amp; b&#233;&lt;p&gt;\n\t c<br>d<p>in<b>li</b>ne",
            ["a &amp; bé<p> c d", "inline"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script ><style>p{}</style><!-- <p>no -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a>b" class=x>one<p class=cookieNotice>no<p>two<span hidden>no</span>',
            ["one", "two"],
        ),
        (
            "<nav><ul><li>no<li>no</nav></div>yes<form><input>no</form><footer>no",
            ["yes"],
        ),
        (
            '<div class="has-sidebar"><header>no</header><article><header><h1>yes',
            ["yes"],
        ),
        ('cut<a href="', ["cut"]),
        (
            f'<form><nav>no</nav><div class="sidebar-left"><h1>yes</h1>{PROSE}<form>no</form>',
            ["yes", PROSE],
        ),
        (
            f'<header><h1>no</h1></header><article class="comments-open"><h1>yes</h1><p>{PROSE}',
            ["yes", PROSE],
        ),
        (
            f"<form><h1>no</h1></form><div class=masthead><h1>no</h1></div>{PROSE}",
            [PROSE],
        ),
        (f"<h1>yes</h1><div id=comments><h1>no</h1>{PROSE}", ["yes"]),
        (f"<aside><h1>no</h1>{PROSE}", []),
        (
            "<header class=entry-header><h1>one</header><main><header><h1>two",
            ["one", "two"],
        ),
    ],
)
def test_extracts_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_removes_boilerplate_and_keeps_articles(spark):
    rng = random.Random(5)
    article = prose(rng, 40)
    long_article = prose(rng, 200_000)
    cases = [
        *make_site_pages(rng, "plain.example", 20, marked=False),
        *make_site_pages(rng, "two.example", 2, marked=False),
        *make_site_pages(rng, "marked.example", 20, marked=True),
        *[("http://copies.example/", f"<p>{article}</p>", article)] * 6,
        ("http://long.example/", "<div>" * 5000 + long_article, long_article),
        (
            None,
            f"<h1>Title</h1><div id=s1><p>{article}</div><div id=s2><p>end<ul><li>it",
            f"Title\n{article}\nend\nit",
        ),
        (
            None,
            f"<div><p>{article}</div><div class=x><article><p>a teaser</article></div>",
            article,
        ),
        (
            None,
            f"<article><h1>Title</h1>{article}</article><article><h3>Next</h3>a teaser",
            f"Title\n{article}",
        ),
        *[
            (None, f"<p>{article}", article),
            ("no url", f"<p>{article}<p>more<p><a>a link</a>", f"{article}\nmore"),
        ],
        *[
            ("https://plain.example/null", None, ""),
            ("https://plain.example/empty", "", ""),
        ],
    ]
    check_main_text(spark, cases)


def test_large_host_is_sharded(spark, split_everything):
    check_main_text(
        spark,
        list(make_site_pages(random.Random(6), "large.example", 200, marked=False)),
        shard_bytes=20_000,
    )


@pytest.mark.parametrize(
    "shard_bytes", [2**22, 3000, 300], ids=["whole", "five pages", "one page"]
)
def test_boilerplate_detection_near_frequency_threshold_is_independent_of_sharding(
    spark, shard_bytes
):
    rng = random.Random(7)
    pages_by_notice = {
        prose(rng, 10): rng.sample(range(40), count) for count in [11, 12] * 4
    }
    cases = []
    for page_number in range(40):
        article, page_notices = prose(rng, 60), [
            notice for notice, pages in pages_by_notice.items() if page_number in pages
        ]
        expected_notices = [
            notice for notice in page_notices if len(pages_by_notice[notice]) < 12
        ]
        cases.append(
            (
                f"https://a.example/{page_number}",
                "<p>".join(["", article, *page_notices]),
                "\n".join([article, *expected_notices]),
            )
        )
    check_main_text(spark, cases, shard_bytes=shard_bytes)


def test_plan_for_many_templates_preserves_map_columns(spark, split_everything):
    cases = list(make_site_pages(random.Random(8), "headers.example", 8, marked=False))
    rows = [(url, html, [("server", "any")]) for url, html, _ in cases]
    result_df = extract_main_text(
        documents(spark, rows, "url string, html string, headers map<string, string>")
    )
    assert collect_sorted_columns(result_df, "text", "headers.server") == sort_rows(
        (text, "any") for _, _, text in cases
    )


def test_extract_main_text_handles_empty_input(spark):
    check_main_text(spark, [])
