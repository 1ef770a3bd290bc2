"""Test main text extraction on synthetic pages: per-host boilerplate, markup hints and malformed HTML."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadwarden.llm.articles import RepetitionStats, find_article_blocks
from loadwarden.llm.extraction import extract_main_text
from loadwarden.llm.markup import parse_page
from tests.llm import plain
from tests.llm.plain import generate_text

MENU = "".join(
    f'<a href="/{name}">{name}</a> ' for name in ("home", "news", "sport", "about")
)
HTML_FRAGMENTS = '<div> </div> <article> </article> <main> <p> <h1> </h1> <nav> <td> <a> <br> < " x y'.split()
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-bar">{notice}</div><main><article>
        <header><h1>{title}</h1><span>by someone</span></header>{body}<div class="ad">{advert}</div>
        <footer>{notice}</footer></article><section id="comments"><article><p>{comment}</p></article></section></main>
        <aside><p>{advert}</p></aside><form><label>Mail</label><p>Sign up</p></form><footer>{footer}</footer>""",
    "named": """<div id="topNav">{menu}</div><div class="wrap has-sidebar">
        <div class="post"><h1>{title}</h1>{body}</div>
        <div class="sidebar"><p>{advert}</p></div><ul class="comment-list"><li>{comment}</ul></div>
        <div class="footer">{footer}</div>""",
    "anonymous": """<div class="a">{menu}</div><div class="b">{notice}</div><div class="c"><h1>{title}</h1>
        <div class="d">{body}<p>{footer}</p></div>
        <div class="e"><div class="f"><b>reader</b><p>{comment}</p></div></div>
        </div><div class="g">{advert}</div>""",
    "table": """<form><table><tr><td colspan=2>{notice}<tr><td class=l>{menu}<td class=m><h1>{title}</h1>{body}
        <td class=r>{advert}<tr><td>{footer}</table></form>""",
    "nameless": """<div>{menu}</div><div><h1>{title}</h1><span>1 May</span>{body}<div><h3>Replies</h3>
        <div><b>reader</b><p>{comment}</p></div></div></div><div><div>{menu}<p>{advert}</p></div></div>{footer}""",
    "flat": "<p>{notice}<p>Home<p>About<h1>{title}</h1>{body}<p>{footer}",
}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_texts(spark, rows, **options) -> list[str]:
    return [
        row.text
        for row in sorted(extract_main_text(pages(spark, rows), **options).collect())
    ]


def article(article_id: int) -> list[str]:
    return [
        generate_text(f"{article_id} {index}", 40 if index else 6) for index in range(4)
    ]


def render_page(layout: str, seed: int, blocks: list[str]) -> str:
    return LAYOUTS[layout].format(
        menu=MENU,
        notice=generate_text("notice", 25),
        footer=generate_text("footer", 15),
        advert=generate_text(f"advert {seed}", 12),
        comment=generate_text(f"comment {seed}", 150),
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
    )


def extract_single_page_text(html: str) -> str:
    page = parse_page(html)
    return "\n".join(
        page.texts[i]
        for i in find_article_blocks(page, RepetitionStats(1, [1] * len(page.texts)))
    )


@pytest.mark.parametrize(
    ("per_host", "options"), [(2, {}), (120, {"group_bytes": 100_000})]
)
def test_extracts_only_article_for_all_layouts_on_small_and_split_hosts(
    spark, per_host, options
):
    layouts = [layout for layout in LAYOUTS for _ in range(per_host)]
    rows = [
        (i, f"https://{layout}.test/{i}", render_page(layout, i, article(i)))
        for i, layout in enumerate(layouts)
    ]
    assert extract_texts(spark, rows, **options) == [
        "\n".join(article(i)) for i in range(len(rows))
    ]


def test_template_detection_requires_distinct_pages_on_same_host(spark):
    first, second = (render_page("flat", i, article(i)) for i in (1, 2))
    urls = [
        "http://a.test/1",
        "http://a.test/2",
        "http://b.test/1",
        "http://c.test/1",
        "https://user@C.test:8080/?2",
    ]
    rows = list(zip(range(5), urls, [first, first, second, first, second]))
    assert [
        generate_text("notice", 25) in text for text in extract_texts(spark, rows)
    ] == [True, True, True, False, False]


def test_removes_sitewide_boilerplate_but_keeps_quotes_and_duplicate_articles(spark):
    quote = generate_text("quote", 30)
    boilerplate = generate_text("plea", 20)
    articles = [article(i) + [quote] * (i < 4) for i in range(9)] + [article(8)] * 3
    rows = [
        (i, "http://a.test/", render_page("semantic", i, [*blocks, boilerplate]))
        for i, blocks in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == ["\n".join(blocks) for blocks in articles]


def test_removes_inline_boilerplate_shared_by_few_pages(spark):
    def render_with_banner(article_id: int) -> str:
        banner = (
            f'<div class="q7">{generate_text(f"offer {article_id % 10}", 12)}</div>'
        )
        return render_page("semantic", article_id, article(article_id)).replace(
            "</p><p>", f"</p>{banner}<p>", 1
        )

    rows = [(i, "http://a.test/", render_with_banner(i)) for i in range(20)]
    assert extract_texts(spark, rows) == ["\n".join(article(i)) for i in range(20)]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("plain  text", "plain text"),
        (
            "<p>a &amp;amp; b &#233;&#x41;&nbsp;&lt;i&gt;\n\tc < d</p>",
            "a &amp; b éA <i> c < d",
        ),
        ("<P>un<B>bro</B>ken<br>next<p><b>open<p>last", "unbroken\nnext\nopen\nlast"),
        (
            '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- <p>no -->yes',
            "yes",
        ),
        (
            '<p title="a > b">seen<span hidden>no</span><i style="display: none">no</i><svg><text>no</svg>',
            "seen",
        ),
        (
            "<article><h2>head</h2><ul><li>1<li>2</ul><p>see <a href=x>it</a></article>x",
            "head\n1\n2\nsee it",
        ),
        ("</div></p><p>stray</span> ends<script>never closed", "stray ends"),
        (
            "<div><h1>h</h1><p>lead<div><p>one<p>two</div><div>ad</div><div><h2>x</h2><p>y",
            "h\nlead\none\ntwo\nx\ny",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_handles_malformed_and_edge_case_html(source, expected):
    assert extract_single_page_text(source) == expected


def test_handles_oversized_numeric_character_references():
    assert (
        extract_single_page_text(f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &amp;")
        == "\N{REPLACEMENT CHARACTER} A &"
    )


def test_handles_deeply_nested_unclosed_elements():
    title, *body = article(1)
    html = f"<h1>{title}</h1>" + "".join(f"<p>{block}</p>" for block in body)
    assert extract_single_page_text(
        f"<article>{html}" + "<div><b>reader</b><p>yes</p>" * 20_000
    ) == "\n".join([title, *body])
    assert (
        extract_single_page_text(
            '<div class="sidebar">' * 20_000 + html + "<p>more" * 20_000
        ).count("\n")
        == 20_003
    )


@plain.deterministic_settings
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_tag_sequences(fragments):
    assert "  " not in extract_single_page_text("".join(fragments))


def test_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(20_000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "not a url", "<p>kept"),
        (3, "not a url", "<p>kept"),
    ]
    rows += [(4, "x", "<a " * 50_000)]
    rows += [
        (5, "http://long.test", "<div>" * 5000 + "<p>".join(lines)),
        (6, "http://blank.test", "<p> </p>"),
    ]
    assert extract_texts(spark, rows) == [
        "",
        "",
        "kept",
        "kept",
        "",
        "\n".join(lines),
        "",
    ]
    conflicting_df = plain.with_conflicting_columns(pages(spark, [(None, "u", "x")]))
    assert plain.preserves_conflicting_columns(extract_main_text(conflicting_df))
    assert extract_texts(spark, []) == []


def test_large_host_counts_are_independent_of_partitioning(spark):
    # Of 300 distinct pages, six share one banner and five another. Only page 11 has a third; its duplicates count once.
    kinds = dict(enumerate(["common"] * 6 + ["rare"] * 5 + ["single"]))
    offers = {article_id: generate_text(kind, 12) for article_id, kind in kinds.items()}

    def render_with_banner(index: int, copy_id: int) -> str:
        banner = (
            f'<div class="q{kinds[index]}">{offers[index]}</div>'
            if index in offers
            else ""
        )
        return render_page("semantic", index, article(index)).replace(
            "</p><p>", f"</p>{banner}<!-- {copy_id} --><p>", 1
        )

    article_ids = [*range(300), *[10] * 150, *[11] * 150]
    rows = [
        (page_id, "http://a.test/", render_with_banner(i, page_id))
        for page_id, i in enumerate(article_ids)
    ]
    rows += [(page_id, "http://a.test/", None) for page_id in range(600, 610)]
    expected = [
        article(i)[:2] + [offers.get(i)] * (i == 11) + article(i)[2:]
        for i in article_ids
    ] + [[]] * 10
    unsplit, *split = (
        sorted(extract_main_text(pages(spark, rows), group_pages=n).collect())
        for n in (1000, 160, 3)
    )
    assert [row.text for row in unsplit] == ["\n".join(blocks) for blocks in expected]
    assert split == [unsplit, unsplit]


@pytest.mark.parametrize(
    "options", [{"group_pages": 5000, "group_bytes": 1 << 30}, {"group_bytes": 500_000}]
)
def test_removes_repeated_banners_when_host_has_many_unrelated_pages(spark, options):
    # One notice appears on two pages. Another banner rotates through sixty texts and has unique text on one page.
    banners = (
        [("q1", "section")] * 2
        + [("q2", f"offer {i % 60}") for i in range(120)]
        + [("q2", "once")]
    )

    def render_with_banner(index: int) -> str:
        banner = "".join(
            f'<div class="{name}">{generate_text(seed, 12)}</div>'
            for name, seed in banners[index : index + 1]
        )
        return render_page("semantic", index, article(index)).replace(
            "</p><p>", f"</p>{banner}<p>", 1
        )

    for num_pages in (len(banners), 3000):
        rows = [(i, "http://a.test/", render_with_banner(i)) for i in range(num_pages)]
        assert extract_texts(spark, rows, **options) == [
            "\n".join(article(i)) for i in range(num_pages)
        ]


def test_split_hosts_with_null_or_single_block_pages(spark):
    rows = [(i, "http://blank.test/", None) for i in range(6)] + [
        (i, "http://a.test/", f"<p>{i}") for i in range(6, 9)
    ]
    assert extract_texts(spark, rows, group_pages=1) == [""] * 6 + ["6", "7", "8"]


def test_parses_pages_once_for_all_aggregations(spark):
    rows = [
        (i, "http://a.test/", render_page("flat", i, article(i))) for i in range(12)
    ]
    extracted_df = extract_main_text(pages(spark, rows), group_pages=4)
    extracted_df.collect()
    executed_plan = (
        extracted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert executed_plan.count("MapInArrow") == 1
