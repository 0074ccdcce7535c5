"""Tests for main text extraction on unseen HTML layouts and for exact tree CRF inference.

The pages defined here are synthetic test data.
"""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from reservelake.llm import queries
from reservelake.llm.html_extraction import ContentModel
from reservelake.llm.html_layouts import generate_layout_examples
from reservelake.llm.html_tree import extract_node_features, parse_blocks
from reservelake.llm.tree_crf import Forest
from tests.building import create_dataframe, values
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    read_table_rows,
    with_clashing_columns,
)

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town was cut off from the road."
SECOND_PARAGRAPH = "Crews from three districts worked until noon to raise the wall along the old harbour."
OTHER = (
    "This is a long remark that has nothing to do with the story but reads like prose. "
    * 6
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
LAYOUTS = [
    f"<header><h1>Daily</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article></main><footer>Legal",
    f"<div id=top>{NAV_LINKS_HTML}</div><div class=post-body>{ARTICLE_HTML}</div><div id=sideBar><p>{OTHER}</div>",
    f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>© Daily 2026</div>",
    f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>All rights reserved",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>Contact us</table>",
    f"<article>{ARTICLE_HTML}</article><section id=comments><h3>Replies</h3><p>{OTHER}<p>{OTHER}",
    f"<article>{ARTICLE_HTML}<div class=comments><article class=comment><p>{OTHER}</div></article>",
    f"<div class=cookie-notice><p>{OTHER}</p><button>OK</button></div><div id=content>{ARTICLE_HTML}",
    f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><div class='ad box'>Buy now</div>"
    f"<section><p>Yes.</p><aside><p>{OTHER}</aside><p>{SECOND_PARAGRAPH}</section><footer>Tags</footer>",
    f"<div class='page has-sidebar'><main>{ARTICLE_HTML}<form><p>Sign up<input></form></main></div>",
    f"<form id=page><div id=menu>{NAV_LINKS_HTML}</div><div id=main>{ARTICLE_HTML}</div></form>",
    f"<body>{ARTICLE_HTML}</body>",
    f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer><p>{OTHER}</p></footer>",
]


@pytest.fixture(scope="module", params=["no pages", "given pages"])
def model(spark, data_dir, request):
    pages_df = queries.read_table(spark, data_dir, "pages")
    return ContentModel.fit_to_markup(
        pages_df.limit(0) if request.param == "no pages" else pages_df
    )


def extract_texts(spark, model, pages):
    pages_df = with_clashing_columns(
        create_dataframe(spark, "page_id long, html string", list(enumerate(pages)))
    )
    result_rows = model.extract(pages_df).orderBy("page_id").collect()
    assert_clashing_columns_preserved(result_rows)
    return [row.text for row in result_rows]


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    weights = np.random.default_rng(0).normal(0, 2, (7, 3, 3))
    nodes = np.arange(7)
    features = [(str(node),) for node in nodes]
    feature_index = {str(node): node for node in nodes}
    forest = Forest(parents, depths, np.linspace(1, 0, 7), features, feature_index)
    log_potentials = forest.log_potentials(weights)
    expected = np.zeros_like(weights)
    for states in product(range(3), repeat=7):
        indices = nodes, np.append(states, 0)[parents], states
        expected[indices] += np.exp(log_potentials[indices].sum())

    assert forest.edge_marginals(weights) == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> &amp;&#x41;&copy\n c<br>d<p>e</P >f", ["ab &A© c d", "e", "f"]),
        (
            '<title>t</title><script>"<p>x</p>"</script><!-- <p>y --><style>p{}</style>a',
            ["a"],
        ),
        ("<p title='x>y' a=\"'\">1 < 2 &lt;b&gt;<hr>3", ["1 < 2 <b>", "3"]),
        (
            '<div hidden><p>x</div><p class="not hidden">a<i style="display: none">x</i>b',
            ["ab"],
        ),
        (
            "<ul><li>a<li>b</ul></div></span><svg/>c<![CDATA[x]]><script>x",
            ["a", "b", "c"],
        ),
        ("&#" + "9" * 5000 + ";<a href", ["�"]),
    ],
)
def test_parses_html_into_clean_text_blocks(page, blocks):
    assert [node.text for node in parse_blocks(page) if node.text] == blocks


def test_parses_malformed_html_into_valid_tree():
    fragments = [
        *"<>/=\"'& x",
        "<div hidden>",
        *"<p> </p> <h1> <td> <tr> </div> <svg>".split(),
    ]
    rng = random.Random(0)
    for _ in range(3000):
        nodes = parse_blocks("".join(rng.choices(fragments, k=rng.randrange(25))))
        assert all(node.depth == nodes[node.parent].depth + 1 for node in nodes[1:])
        assert len(extract_node_features(nodes)) == len(nodes)


def test_extracts_same_article_from_every_layout(spark, model):
    text_by_layout = dict(zip(LAYOUTS, extract_texts(spark, model, LAYOUTS)))
    assert text_by_layout == dict.fromkeys(
        LAYOUTS, f"Flood\n\n{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"
    )


def test_block_error_rate_is_low_on_unseen_pages(spark, model):
    pages, main_texts = zip(*generate_layout_examples(300, seed=1))
    num_correct = num_errors = 0
    for actual, expected in zip(extract_texts(spark, model, pages), main_texts):
        actual = set(actual.split("\n\n"))
        expected = set(expected.split("\n\n"))
        num_correct = num_correct + len(actual & expected)
        num_errors = num_errors + len(actual ^ expected)
    assert num_errors < 0.02 * num_correct


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    deep_page = "<div>" * 3000 + f"<article><p>{FIRST_PARAGRAPH}"
    actual = extract_texts(
        spark,
        model,
        [
            None,
            "",
            "<p> </p>",
            f"<nav>{NAV_LINKS_HTML}</nav>",
            long_page,
            deep_page,
            deep_page,
        ],
    )
    assert actual == [
        "",
        "",
        "",
        "",
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    assert model.extract(create_dataframe(spark, "html string", [])).isEmpty()


def test_fit_learns_class_names_from_labelled_pages(spark):
    def build_page(page_id):
        divs = [
            f"<div class=foo><p>keep {page_id}</div>",
            f"<div class=bar><p>drop {page_id}</div>",
        ]
        return "".join(divs[:: 1 if page_id % 2 else -1])

    rows = [*((build_page(i), f"keep {i}") for i in range(20)), (None, None), ("", "")]
    labelled_df = create_dataframe(spark, "html string, main_text string", rows)

    fitted_model = ContentModel.fit(labelled_df)
    assert extract_texts(spark, fitted_model, [build_page(98), build_page(99)]) == [
        "keep 98",
        "keep 99",
    ]
    assert extract_texts(
        spark, ContentModel.fit(labelled_df.limit(0)), [build_page(99)]
    ) == [""]


def test_fit_to_markup_generalizes_to_pages_without_article_tags(spark):
    def build_page(page_id, tag, repeats):
        article_html = f"<{tag} class=inhalt>{ARTICLE_HTML * repeats}</{tag}>"
        return f"{article_html}<div class=meinungen><p>{page_id} {OTHER}</p></div>"

    tagged_df = create_dataframe(
        spark,
        "html string",
        [(None,), *((build_page(i, "article", 9),) for i in range(60))],
    )
    actual = extract_texts(
        spark, ContentModel.fit_to_markup(tagged_df), [build_page(99, "div", 1)]
    )
    assert actual == [f"Flood\n\n{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"]


def test_extract_main_text_returns_article_for_every_page(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        cleaned_blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, cleaned_blocks))

    assert values(
        queries.extract_main_text(spark, data_dir), "page_id", "text"
    ) == sorted(
        (page["page_id"], extract_article_text(page["html"]))
        for page in read_table_rows(data_dir, "pages")
    )
