import html
import random
import re
from functools import cache

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.llm.html_lines import extract_content_lines
from tablewright.llm.neighbours import with_neighbours
from tablewright.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tablewright.llm.tables import PAGES
from tablewright.sources.tables import create_literal_table
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_random_strings,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    read_stored_records,
)


def make_templated_page(site: str, text: str) -> str:
    """Build a synthetic page whose boilerplate cannot be identified from the markup alone."""
    first, *rest = (f"<div>{line}</div>" for line in text.split("\n"))
    return f"<div>Welcome to {site}</div>{first}<div>Buy our mugs</div>{''.join(rest)}<div>&copy; {site}</div>"


def test_query_returns_article_text_and_parses_each_page_once(spark, supplied_dir):
    expected = []
    for page in read_stored_records(PAGES, supplied_dir):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(b.replace("<b>", "")).split()) for b in blocks),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    texts_df = queries.page_texts(spark, supplied_dir)
    assert_same_rows(texts_df, expected)
    assert get_executed_plan(texts_df).count("read_lines(") == 1


def test_differencing_removes_per_host_template(spark):
    sites = [f"site{i % 7 if i % 3 else 0}.test" for i in range(600)]
    pages = [
        (i, f"http://{site}/news/{i}", make_templated_page(site, prose(i, 40)))
        for i, site in enumerate(sites)
    ]
    extracted_df = extract_main_text(create_literal_table(spark, pages, PAGES.schema))
    assert_same_rows(extracted_df.drop("url"), [(i, prose(i, 40)) for i in range(600)])


def test_diffs_against_nearest_url_path_excluding_duplicates(spark):
    page_specs = [
        ("a/1", "a", 1),
        ("a/2", "a", 2),
        ("b/1", "b", 3),
        ("b/2", "b", 4),
        ("b/2x", "b", 4),
        ("b/3", "b", 5),
    ]
    pages = [
        (seed, f"http://x.test/{path}", make_templated_page(section, prose(seed, 30)))
        for path, section, seed in page_specs
    ]
    extracted_df = extract_main_text(create_literal_table(spark, pages, PAGES.schema))
    assert_same_rows(
        extracted_df.drop("url"), [(seed, prose(seed, 30)) for *_, seed in page_specs]
    )


def test_keeps_shared_article_paragraphs_and_drops_other_shared_lines(spark):
    render_page = "<article><p>{}</p><p>A quotation</p><div>Print this page</div></article>".format
    pages = [(i, f"http://x.test/{i}", render_page(prose(i, 12))) for i in range(2)]
    extracted_df = extract_main_text(create_literal_table(spark, pages, PAGES.schema))
    assert_same_rows(
        extracted_df.drop("url"),
        [(i, prose(i, 12) + "\nA quotation") for i in range(2)],
    )


def test_handles_edge_case_pages(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        (None, None, None, ""),
        (1, "http://a.test/", "", ""),
        (2, "nonsense", "<p>same", "same"),
    ]
    cases += [
        (3, None, "<p>same", "same"),
        *[(4, "http://b.test/", "<p>twice", "twice")] * 2,
    ]
    cases += [(5, "http://c.test/1", make_templated_page("c", long_text), long_text)]
    cases += [(6, "http://c.test/2", make_templated_page("c", "short"), "short")]
    pages_df = create_literal_table(spark, [case[:3] for case in cases], PAGES.schema)
    rows = collect_records(extract_main_text(with_conflicting_columns(pages_df)))
    assert_same_rows(
        [(row["page_id"], row["text"]) for row in rows],
        [(case[0], case[3]) for case in cases],
    )
    assert_columns_preserved(rows)
    assert extract_main_text(pages_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a <b>b</b>c\n\t d&amp;&#233;&nbsp;<p>e<br>f", ["a bc d&é", "e", "f"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><p hidden>h</p>x",
            ["x"],
        ),
        (
            "<header>h</header><nav>n</nav><form>f</form><aside>s</aside>x<footer>f",
            ["x"],
        ),
        (
            '<div class="cookie-notice">c</div><div id=comments><p>c</div><div class="has-sidebar">x</div>',
            ["x"],
        ),
        (
            "<div><a>Home</a> | <a>About</a></div><div>See <a>this</a></div>",
            ["See this"],
        ),
        (
            "<p>out</p><article><header><h1>T</h1></header><p><a>in</a></p><p class=ad>a<p>b</article>",
            ["T", "in", "b"],
        ),
        ("<ul><li class=promo>p<li>x</ul></div></span>y", ["x", "y"]),
        ("<form>Search<main><p>x</main>Send</form>", ["x"]),
        (
            "<main><p>m</p><article class=comments-open><p>x<article><p>reply</article></article></main>",
            ["x"],
        ),
        ("<article><p>t</article><div>The real story</div>", ["t", "The real story"]),
    ],
)
def test_filters_boilerplate_by_markup(markup, lines):
    assert [line.text for line in extract_content_lines(markup)] == lines


def test_parser_handles_malformed_markup():
    # Generate deliberately malformed HTML.
    fragments = [
        "<p>x",
        "</p>",
        "<a ",
        "<![",
        "<!--",
        "<?",
        "]]>",
        ">",
        "&#",
        "&#" + "9" * 5000 + ";",
        "<nav>",
        "\x00",
    ]
    for markup in generate_random_strings(fragments, 2000):
        assert all(line.text for line in extract_content_lines(markup))


def test_alignment_is_a_longest_common_subsequence():
    @cache
    def get_lcs_length(a: tuple, b: tuple) -> int:
        if not a or not b:
            return 0
        return (
            1 + get_lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(get_lcs_length(a[1:], b), get_lcs_length(a, b[1:]))
        )

    rng = random.Random(0)
    for _ in range(500):
        left, right = (
            tuple(rng.choices(range(4), k=rng.randrange(12))) for _ in range(2)
        )
        indices, right_iter = longest_common_subsequence(
            np.array(left), np.array(right)
        ), iter(right)
        assert indices == sorted(set(indices)) and all(
            left[i] in right_iter for i in indices
        )
        assert len(indices) == get_lcs_length(left, right)


@pytest.mark.parametrize("count", [1, 2, 3000])
def test_neighbours_cross_block_boundaries_and_wrap_around(spark, count):
    neighbours_df = with_neighbours(
        spark.range(count).selectExpr("id", "id AS value"), ["id"], "value"
    )
    assert_same_rows(
        neighbours_df, [(i, i, (i - 1) % count, (i + 1) % count) for i in range(count)]
    )
