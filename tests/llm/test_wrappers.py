"""Test main-content extraction on sites with known article text. All pages are synthetic."""

import html
import re
from itertools import permutations, product
from string import ascii_lowercase

import pytest

from claimsift.llm import dom, queries, wrappers
from tests.llm.corpora import prose, make_dataframe, with_clashing_columns
from tests.llm.sites import SiteTemplate
from tests.support import assert_same_rows, records, read_stored_records

LEGAL_TEXT = prose("legal", 120)
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
# CSS class names use only letters because node labels ignore digits.
NAMES = ["x" + "".join(letters) for letters in product(ascii_lowercase, repeat=2)]

# Site layouts with and without semantic hints in their markup.
LAYOUTS = {
    "flat": "<div>Welcome to our site</div>{article}<div>{legal}</div>",
    "in-between": "<div>{article}<p>Thanks for reading, and tell your friends.</p></div>",
    "rotating": "<div>{stock}</div>{article}",
    "opaque": '<div class="k1"><ul>{menu}</ul></div><div class="w"><div class="q">{article}</div>'
    '<div class="z"><p>{chatter}</p></div></div><div class="f">{legal}</div>',
    "table": "<table><tr><td>{legal}<td>{article}<td><ul>{menu}</ul></table>",
    "semantic": "<header><h1>{chatter}</h1></header><nav>{chatter}</nav><main><article>{article}"
    '<div class="ad-slot">{chatter}</div><footer>{chatter}</footer></article>'
    '<section id="comments"><article><p>{chatter} {legal}</p></article></section>'
    "</main><aside>{chatter}</aside>",
    "wrapped": '<form><div class="page has-sidebar"><div class="cookie-notice">{chatter}</div>'
    '<div id="post-{n}">{article}</div><div class="sidebar">{chatter}</div></div></form>',
}


def run_extraction(spark, pages):
    pages_df = make_dataframe(spark, "page_id long, url string, html string", pages)
    pages_df = with_clashing_columns(pages_df, "host", "template", "slots", "text")
    return wrappers.extract_text(pages_df, wrappers.induce_wrappers(pages_df))


def texts(spark, pages):
    pages_with_ids = [(n, *page) for n, page in enumerate(pages)]
    return [
        row["text"]
        for row in records(run_extraction(spark, pages_with_ids).orderBy("page_id"))
    ]


def article(seed, paragraphs=3):
    return [prose(f"{seed}/{n}", 30 if n else 5) for n in range(1 + paragraphs)]


def page(layout, n, blocks):
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    dynamic_text = {
        "chatter": prose(f"chatter {n}", 12),
        "stock": prose(f"stock {n % 3}", 12),
    }
    return LAYOUTS[layout].format(
        article=body, legal=LEGAL_TEXT, menu=MENU_HTML, n=n, **dynamic_text
    )


def test_sample_pages_match_reference(spark, large_dir):
    def build_expected_row(row):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": text,
            "n_chars": len(text),
        }

    result_df = queries.page_articles(spark, large_dir).drop("n_template_blocks")
    assert_same_rows(
        result_df, map(build_expected_row, read_stored_records(large_dir, "pages"))
    )


def test_learns_template_per_host(spark, as_if_large):
    cases = [
        (name, n, article(f"{name}{n}", 1 + n % 4))
        for name in LAYOUTS
        for n in range(20)
    ]
    pages = [
        (f"http://{name}.test/{n}", page(name, n, blocks)) for name, n, blocks in cases
    ]
    assert texts(spark, pages) == ["\n".join(blocks) for *_, blocks in cases]


@pytest.mark.parametrize(("hints", "exact_share"), [(True, 0.99), (False, 0.97)])
def test_exact_match_rate_on_random_layouts(spark, hints, exact_share):
    sites = [SiteTemplate(seed, hints) for seed in range(1000, 1080)]
    cases = [
        (f"http://{n}.test/", *site.page())
        for n, site in enumerate(sites)
        for _ in range(8)
    ]
    actual = texts(spark, [case[:2] for case in cases])
    assert sum(
        text == case[2] for text, case in zip(actual, cases)
    ) >= exact_share * len(cases)


def test_boilerplate_detection_is_scoped_to_host(spark):
    pages = [
        (f"http://a.test/{n}", page("in-between", n, article(n))) for n in range(3)
    ]
    *_, same_host_text, other_host_text = texts(
        spark, [*pages, ("http://b.test/", pages[-1][1])]
    )
    assert (
        other_host_text
        == f"{same_host_text}\nThanks for reading, and tell your friends."
    )


def test_handles_multiple_layouts_per_host(spark):
    cases = [(["flat", "opaque", "table"][n % 3], n, article(n)) for n in range(18)]
    pages = [(f"http://a.test/{n}", page(name, n, blocks)) for name, n, blocks in cases]
    assert texts(spark, pages) == ["\n".join(blocks) for *_, blocks in cases]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    exact_duplicates = [("exact", article("same"))] * 5
    near_duplicates = [("near", [*article("same"), f"Update {n}"]) for n in range(5)]
    mostly_duplicates = [("most", article("same" if n else "other")) for n in range(12)]
    series = [("series", ["Weekly report", *article(n)]) for n in range(4)]
    cases = list(
        enumerate(exact_duplicates + near_duplicates + mostly_duplicates + series)
    )
    pages = [
        (f"http://{host}.test/{n}", page("semantic", n, text))
        for n, (host, text) in cases
    ]
    assert texts(spark, pages) == ["\n".join(blocks) for _, (_, blocks) in cases]


@pytest.mark.parametrize("copies", [2, 40])
def test_keeps_element_unique_to_duplicated_page(spark, copies):
    other_pages = [("http://a.test/", page("flat", n, article(n))) for n in range(6)]
    title, *paragraphs, quote = article("quoting")
    base_html = page("flat", 0, [title, *paragraphs, quote])
    blockquote_html = base_html.replace(
        f"<p>{quote}</p>", f"<blockquote>{quote}</blockquote>"
    )
    actual = texts(spark, [("http://a.test/", blockquote_html)] * copies + other_pages)
    assert actual[:copies] == ["\n".join([title, *paragraphs, quote])] * copies


def test_learns_rare_layout_among_many_common_layout_variants(spark):
    tag_orders = list(permutations(["nav", "aside", "footer", "header"]))
    variants = [
        "".join(f"<{tag}>{MENU_HTML}</{tag}>" for tag in order)
        for order in tag_orders * 4
    ]
    common_pages = [
        page("opaque", n, article(n)) + variant for n, variant in enumerate(variants)
    ]
    rare_articles = [article(f"rare {n}") for n in range(3)]
    pages = [page("in-between", 0, blocks) for blocks in rare_articles] + common_pages
    actual = texts(spark, [("http://a.test/", markup) for markup in pages])
    assert actual == [
        "\n".join(blocks)
        for blocks in [*rare_articles, *map(article, range(len(variants)))]
    ]


def test_learns_template_for_every_site_section(spark):
    cases = [(name, article(f"{name}{n}")) for name in NAMES[:40] for n in range(3)]
    render_section = '<div class="post category-{}">{}</div>'.format
    pages = [
        ("http://a.test/", render_section(name, page("in-between", 0, text)))
        for name, text in cases
    ]
    assert texts(spark, pages) == ["\n".join(blocks) for _, blocks in cases]


def test_learns_template_for_host_with_only_large_layouts(spark):
    filler_html = "".join(
        f'<div class="decoration tile-of-the-grid {name}"></div>' for name in NAMES
    )
    pages = [page("in-between", n, article(n)) + filler_html for n in range(4)]
    assert all(len(dom.parse_html(markup)[0].shape()) > 20_000 for markup in pages)
    actual = texts(spark, [("http://a.test/", markup) for markup in pages])
    assert actual == ["\n".join(article(n)) for n in range(4)]


def test_keeps_low_cardinality_table_cells_and_list_items(spark):
    containers = ["<article>{}</article>", '<div class="q">{}</div>', "{}"]
    pages, expected = [], []
    for (host, container), n in product(enumerate(containers), range(60)):
        item, cells = f"Grade {n % 5}", [
            ["yes", "no"][n >> row % 6 & 1] for row in range(14)
        ]
        data_html = f"<ul><li>{item}</ul><table>{''.join(f'<tr><td>{cell}' for cell in cells)}</table>"
        ad_html, body = page("rotating", n, article(n)).split("</div>")
        pages.append(
            (
                f"http://{host}.test/",
                f"{ad_html}</div>{container.format(body + data_html)}",
            )
        )
        expected.append("\n".join([*article(n), item, *cells]))
    assert texts(spark, pages) == expected


def test_keeps_page_specific_text_in_rotating_slot(spark):
    pages = [page("rotating", n, article(n)) for n in range(60)]
    pages[0] = pages[0].replace(prose("stock 0", 12), "A lead of its own")
    expected = [["A lead of its own", *article(0)], *map(article, range(1, 60))]
    actual = texts(spark, [("http://a.test/", markup) for markup in pages])
    assert actual == ["\n".join(blocks) for blocks in expected]


def test_wrapper_generalizes_to_unseen_pages(spark):
    pages = [(n, "http://a.test/", page("in-between", n, article(n))) for n in range(4)]
    train_df, unseen_df = (
        make_dataframe(spark, "page_id long, url string, html string", rows)
        for rows in (
            pages[:3],
            [(3, "http://a.test/", f"<nav>{MENU_HTML}</nav>{pages[3][2]}")],
        )
    )
    (actual,) = records(
        wrappers.extract_text(unseen_df, wrappers.induce_wrappers(train_df))
    )
    assert actual["text"] == "\n".join(article(3))


def test_handles_edge_case_markup(spark):
    paragraphs = [prose(n, 20) for n in range(5000)]
    cases = {
        None: "",
        "": "",
        "<nav>menu</nav><footer>end</footer>": "",
        "bare < text &amp; &#x1F600;&nbsp;&lt;p&gt;": "bare < text & 😀 <p>",
        "<P>un<B>broken</B>\n\t word<br>next<p>last": "unbroken word\nnext\nlast",
        '<title>t</title><script>"</p>"</script><!-- <p>no --><p title="a>b">yes</i></div>': "yes",
        "<p>a<button>no</button> <span hidden>no</span>b<svg><text>no</text></svg><script>x": "a b",
        "<article><ul><li>one<li>two</ul><table><tr><td>1<td>2</table></article>": "one\ntwo\n1\n2",
        "<div>" * 5000 + "deep": "deep",
        "".join(f"<div><p>{line}</p></div>" for line in paragraphs): "\n".join(
            paragraphs
        ),
    }
    assert texts(spark, [(f"http://{n}.test", x) for n, x in enumerate(cases)]) == [
        *cases.values()
    ]


def test_preserves_duplicates_and_rows_without_id_or_url(spark):
    pages = [
        (*page, "<p>é</p>")
        for page in ((None, None), (1, "no scheme"), (2, "http://a"))
    ] * 3
    expected = [
        {"page_id": page_id, "url": url, "text": "é", "n_chars": 1}
        for page_id, url, _ in pages
    ]
    assert_same_rows(run_extraction(spark, pages).drop("n_template_blocks"), expected)


@pytest.mark.parametrize(
    ("first", "second", "pairs", "union"),
    [
        ("r(a()b(c())d())", "r(b(c()e())x()d())", 4, "r(a()b(c()e())x()d())"),
        ("r(a()b(c()))", "r(b(c())a())", 3, "r(a()b(c())a())"),
        ("r(a(b()))", "r(b())", 1, "r(b()a(b()))"),
    ],
)
def test_tree_matching_preserves_order_and_hierarchy(first, second, pairs, union):
    trees = [dom.from_shape(shape) for shape in (first, second)]
    assert (
        len(dom.match_trees(*trees)) == pairs
        and dom.merge_trees(trees).shape() == union
    )


def test_handles_empty_input(spark):
    assert run_extraction(spark, []).isEmpty()
