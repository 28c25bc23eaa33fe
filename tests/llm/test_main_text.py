"""Test main-text extraction on synthetic sites, and sequence alignment against the standard LCS algorithm."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import CLASHING_COLUMNS, sort_rows, collect_sorted_tuples
from tillwatch.llm.alignment import lcs_indices
from tillwatch.llm.html_lines import LineKind, extract_page_lines
from tillwatch.llm.main_text import extract_main_text


def create_pages_df(spark, rows):
    df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    )
    return df.withColumns(
        {
            name: lit(name)
            for name in [*CLASHING_COLUMNS, "text", "n_chars", "host", "shared"]
        }
    )


def assert_extracted(spark, rows, **options):
    """Assert that extraction returns the expected text for each ``(page_id, url, html, expected_text)`` row."""
    actual_df = extract_main_text(create_pages_df(spark, rows), **options)
    assert collect_sorted_tuples(actual_df, *actual_df.columns) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish the template from the article."""
    blocks = [
        f"Welcome to {section}",
        "Read us every day",
        *paragraphs,
        f"Write to the {section} desk",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize("block_pages", [1, 7, 256])
def test_detects_section_templates_by_diffing_pages(spark, configure, block_pages):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = []
    for page_id in range(30):
        section = ["news", "sport", "travel"][page_id % 3]
        story = [f"Story {page_id}", f"It went on for {page_id} days."]
        url = f"{['http://Big', 'https://big'][page_id % 2]}.example/{section}/{page_id}#top"
        rows.append(
            (page_id, url, make_non_semantic_page(section, *story), "\n".join(story))
        )
    text_with_template = (
        "Welcome to news\nRead us every day\nAlone\nWrite to the news desk"
    )
    rows.append(
        (
            99,
            "http://big.example.org/news/1",
            make_non_semantic_page("news", "Alone"),
            text_with_template,
        )
    )
    assert_extracted(spark, rows, block_pages=block_pages)


def test_preserves_articles_despite_duplicate_pages_and_shared_sentences(spark):
    semantic_html = "<div>Site</div><article><p>{}</p><p>A common saying.</p><div>Tell a friend</div></article>"
    rows = [
        (1, "http://a.example/x/1", make_non_semantic_page("x", "First"), "First"),
        (1, "http://a.example/x/1", make_non_semantic_page("x", "First"), "First"),
        (
            2,
            "http://a.example/x/2",
            make_non_semantic_page("x", "Second", "Quoted"),
            "Second\nQuoted",
        ),
        (
            3,
            "http://a.example/x/3",
            make_non_semantic_page("x", "Third", "Quoted"),
            "Third\nQuoted",
        ),
        *(
            (
                n,
                f"http://b.example/{n}",
                semantic_html.format(n),
                f"{n}\nA common saying.",
            )
            for n in range(4, 8)
        ),
    ]
    assert_extracted(spark, rows)


@pytest.mark.parametrize("block_pages", [3, 256])
def test_removes_template_from_long_runs_of_duplicates_with_varying_boilerplate(
    spark, block_pages
):
    rows = [
        (
            copy_id,
            f"http://a.example/{story}?utm={copy_id}",
            "<nav>Go</nav>" * (copy_id % 7) + make_non_semantic_page("x", story),
            story,
        )
        for story, num_copies in [("A", 3), ("B", 1), ("C", 300), ("D", 5)]
        for copy_id in range(num_copies)
    ]
    text_with_template = "Welcome to x\nRead us every day\nC\nWrite to the x desk"
    rows += [
        (
            copy_id,
            f"http://b.example/{copy_id}",
            make_non_semantic_page("x", "C"),
            text_with_template,
        )
        for copy_id in range(6)
    ]
    assert_extracted(spark, rows, block_pages=block_pages)


@pytest.mark.parametrize("block_pages", [3, 256])
def test_neighbour_search_skips_pages_containing_full_text_and_stops_at_host_boundary(
    spark, block_pages
):
    def make_quoting_row(host: str, page_id: int) -> tuple:
        html = f"<aside>{make_non_semantic_page('x', 'First')}</aside><article><p>Reply {page_id}</p></article>"
        return page_id, f"http://{host}/x/1/{page_id}", html, f"Reply {page_id}"

    text_with_template = "Welcome to x\nRead us every day\nFirst\nWrite to the x desk"
    rows = [
        *(
            (n, f"http://a.example/about/{n}", f"<p>About {n}", f"About {n}")
            for n in range(2)
        ),
        (1, "http://a.example/x/1", make_non_semantic_page("x", "First"), "First"),
        (2, "http://a.example/x/2", make_non_semantic_page("x", "Second"), "Second"),
        (3, "http://a.example/x/3", make_non_semantic_page("x", "Third"), "Third"),
        (
            4,
            "http://b.example/x/1",
            make_non_semantic_page("x", "First"),
            text_with_template,
        ),
        *(
            make_quoting_row(host, page_id)
            for host in ("a.example", "b.example")
            for page_id in range(40)
        ),
    ]
    assert_extracted(spark, rows, block_pages=block_pages)


def test_keeps_article_spanning_sibling_sections_and_removes_adjacent_shared_text(
    spark,
):
    def make_row(page_id: int) -> tuple:
        lines = [
            f"Lead {page_id}.",
            f"Title {page_id}",
            f"{page_id}" * 600,
            f"Part {page_id}",
            f"{page_id}" * 400,
        ]
        article = "<p>{}<section><h1>{}</h1><p>{}</section><section><h2>{}</h2><p>{}</section>".format(
            *lines
        )
        return (
            page_id,
            f"http://a.example/{page_id}",
            f"{article}<p>Read us every day.",
            "\n".join(lines),
        )

    assert_extracted(spark, [make_row(page_id) for page_id in range(3)])


def test_handles_edge_case_pages_and_empty_input(spark):
    lines = [f"line {line_number}" for line_number in range(20_000)]
    rows = [
        (None, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, None, "<p>no address 🙂", "no address 🙂"),
        (4, None, "<p>no address 🙂<p>either", "no address 🙂\neither"),
        (5, "not a URL", "plain <![odd[ x ]]>text</div></p>", "plain text"),
        (
            6,
            "http://a.example/long",
            "<div><b>" + "<div><b>".join(lines),
            "\n".join(lines),
        ),
    ]
    assert_extracted(spark, rows)
    assert_extracted(spark, [])


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>T</title><p> a\n <b>b</b>c &amp;lt;&nbsp;&#233;<br>d<p>e<script>'</p>'</script>f",
            ["a bc &lt; é", "d", "ef"],
        ),
        (
            "<header><h1>Site</h1></header><nav>Go</nav><p>Text</p><aside>More</aside><footer>End</footer>",
            ["Text"],
        ),
        (
            "<p class='cookieNotice'>Agree<p>Text <span class=ad>Buy</span><div id=comments><p>Nice</div>",
            ["Text"],
        ),
        (
            "<div>Promo</div><article><header><h1>Title</h1>By us</header><ul><li>One<li>Two</ul></article>",
            ["Title", "One", "Two"],
        ),
        (
            "<div class=sidebar-left><main><p>Text</p><form><label>Name</label></form></main></div>",
            ["Text"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><div>See <a href=/b>this</a> as well</div>",
            ["See this as well"],
        ),
        (
            "<div hidden>No</div><div style='display: none'><p>No</div><!-- no --><div>Yes</div>",
            ["Yes"],
        ),
        (
            "<article><p>Text</article><section class=comments><article><p>Reply</article></section>",
            ["Text"],
        ),
        (
            "<form><p>Search<article><h1>Title</h1><p>Text<div class=ad>Buy</div></article></form>",
            ["Title", "Text"],
        ),
        (
            "<p class=notice>Agree<form><nav>Go</nav><h1>Title</h1><p>The long story<div class=ad>Buy</div></form>",
            ["Title", "The long story"],
        ),
        ("<p>The long story<form><h1>Sign in</h1><p>Name</form>", ["The long story"]),
        (
            "<p>Text<div id=comments><h2>Replies</h2><p>A reply that is far longer</div>",
            ["Text"],
        ),
        (
            "<div class='page-with-sidebar tag-social'><p>Text</p><div id=sidebar>More</div></div>",
            ["Text"],
        ),
        (
            "<p>Today<div><h1>Title</h1><p>The long story</div><div><p>Ann: nice</div>",
            ["Title", "The long story"],
        ),
        (
            "<div><h1>Title</h1><p>Lead</div><div><p>The rest of it</div>",
            ["Title", "Lead", "The rest of it"],
        ),
    ],
)
def test_separates_boilerplate_from_content_using_markup(html, expected):
    assert [
        text for text, kind in extract_page_lines(html) if kind != LineKind.FURNITURE
    ] == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            candidates = (
                lengths[i, j] + (left_item == right_item),
                lengths[i, j + 1],
                lengths[i + 1, j],
            )
            lengths[i + 1, j + 1] = max(candidates)
    indices = lcs_indices(np.array(left, int), np.array(right, int)).tolist()
    right_iter = iter(right)
    assert len(indices) == lengths[-1, -1] and indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)
