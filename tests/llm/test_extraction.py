"""Tests for main text extraction. All HTML pages in this module are synthetic."""

import random
from itertools import compress, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.extraction import extract_main_text, train_extractor
from tallyloom.llm.extraction.crf import ChainCrf, compute_pairwise_marginals
from tallyloom.llm.extraction.dom import join_blocks_into_lines, extract_leaf_blocks
from tallyloom.llm.extraction.features import extract_page_features
from tallyloom.llm.extraction.jobs import derive_block_labels, extract_page_text
from tallyloom.llm.extraction.names import stands_out
from tests.llm.support import (
    assert_columns_untouched,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples

TITLE = "Kelp returns to the bay"
FIRST = generate_text(0, 45) + "."
OTHER_TEXT = generate_text("other", 30) + "."
NAV_LINKS_HTML = (
    "<ul>" + '<li><a href="/">Home</a><li><a href="/news">World news</a>' * 2 + "</ul>"
)
LABELLED_SCHEMA = "html string, text string"
HTML_FRAGMENTS = [
    *'<>/!-[&#;"= x\x00',
    "<p>",
    "</p>",
    "<li hidden>",
    "<td>",
    "<svg>",
    "<![",
    "<script>",
]
HTML_FRAGMENTS += [
    "<b class=ad>",
    "</b>",
    "<my-menu>",
    "</my-menu>",
    "<div id=side-a>",
    "<h2>",
]


def labelled_page(seed):
    """Generate an HTML page and its expected main text.

    Sections use semantic tags, CSS classes or plain divs. All but the article body are randomly included or omitted.
    """
    rng = random.Random(seed)
    section_template = rng.choice(
        ["<{0}>{2}</{0}>", '<div class="{1}">{2}</div>', "<div>{2}</div>"]
    )
    lines = [
        generate_text(f"{seed} {n}", rng.randint(15, 60)) + "."
        for n in range(rng.randint(1, 8))
    ]
    title = [generate_text(seed, 5)] * rng.randint(0, 1)
    article = "".join(
        [*(f"<h1>{line}</h1>" for line in title), *(f"<p>{line}</p>" for line in lines)]
    )
    comments = (
        f'<div class="c"><a href="/u">reader</a><p>{OTHER_TEXT}</p></div>'
        * rng.randint(2, 6)
    )
    sections = [
        section_template.format("nav", "menu", NAV_LINKS_HTML) * rng.randint(0, 1),
        rng.choice([article, section_template.format("article", "post", article)]),
        section_template.format("aside", "comments", comments) * rng.randint(0, 1),
        section_template.format("footer", "legal", f"© {generate_text(seed, 4)}")
        * rng.randint(0, 1),
    ]
    return "".join(sections), "\n".join(title + lines)


@pytest.fixture(scope="module")
def model(spark):
    plain_texts = [(generate_text(n, 30), generate_text(n, 30)) for n in range(20)]
    return train_extractor(
        make_df(spark, LABELLED_SCHEMA, [*map(labelled_page, range(300)), *plain_texts])
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\td&nbsp;&amp;lt;&#233;<br>e</p>tail",
            ["a bc d &lt;é e", "tail"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c</p> --><p title='>'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<p><b>open<br><p>next</i></div><li>one<li>two<hr>three",
            ["open", "next", "one", "two", "three"],
        ),
        (
            "<p>a<span hidden>x</span>b<p hidden>x<p>c<div style='display: none'><p>x</div>d",
            ["ab", "c", "d"],
        ),
    ],
)
def test_leaf_blocks_contain_visible_text(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)[0]] == blocks


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(model, fragments):
    assert "\n\n" not in extract_page_text("".join(fragments), model)


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_splitting_blocks_at_inline_elements_preserves_lines(fragments):
    page = "".join(fragments)
    assert join_blocks_into_lines(extract_leaf_blocks(page, stands_out)[0]) == [
        block.text for block in extract_leaf_blocks(page)[0]
    ]


def test_labels_match_lines_with_or_without_inline_blocks():
    blocks, _ = extract_leaf_blocks(
        "<p>a <b class=ad>b</b> c<p>d<b class=ad>e</b><my-menu><p>f</my-menu>",
        stands_out,
    )
    assert derive_block_labels(blocks, "a c\nde") == [
        True,
        False,
        True,
        True,
        True,
        False,
    ]


def test_extracted_text_matches_highest_scoring_label_sequence(model):
    def score_labels(page, labels):
        transitions = zip(page.steps, (0, *labels), labels, strict=False)
        weights = (
            model.weights.get(name, 0)
            for names in compress(page.features, labels)
            for name in names
        )
        return sum(
            model.transitions[step][prev_label][label]
            for step, prev_label, label in transitions
        ) + sum(weights)

    pages = [
        (html, extract_page_features(html))
        for html, _ in map(labelled_page, range(500, 560))
    ]
    for html, page in [(html, page) for html, page in pages if len(page.blocks) <= 10]:
        _, best_labels = max(
            (score_labels(page, labels), labels)
            for labels in product((0, 1), repeat=len(page.blocks))
        )
        assert extract_page_text(html, model) == "\n".join(
            block.text for block in compress(page.blocks, best_labels)
        )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2, 2))
    steps = rng.integers(2, size=7)
    scores = transitions[steps] + emissions[:, None, None] * [0, 1]
    path_weights = {
        path: np.exp(scores[range(7), (0, *path[:-1]), path].sum())
        for path in product((0, 1), repeat=7)
    }

    crf = ChainCrf(
        {str(n): weight for n, weight in enumerate(emissions.tolist())},
        transitions.tolist(),
    )
    assert tuple(crf.viterbi([[str(n), "unseen"] for n in range(7)], steps)) == max(
        path_weights, key=path_weights.get
    )
    expected = np.zeros((7, 2, 2))
    for path, weight in path_weights.items():
        expected[range(7), (0, *path[:-1]), path] += weight / sum(path_weights.values())
    assert compute_pairwise_marginals(
        np.vstack([scores[:2], scores]), np.array([2, 7])
    )[2:] == pytest.approx(expected)


def test_exact_match_accuracy_on_held_out_pages(model):
    pages = [labelled_page(seed) for seed in range(1000, 1300)]
    assert (
        np.mean([extract_page_text(page, model) == text for page, text in pages]) > 0.97
    )


def test_training_labels_determine_main_text(spark):
    pages = [
        (
            f"<article><p>{generate_text(n, 30)}</article><aside><p>note {n}</aside>",
            f"note  {n}",
        )
        for n in range(30)
    ]
    trained_model = train_extractor(
        make_df(spark, LABELLED_SCHEMA, [*pages, (None, None)]), max_pages=20
    )
    assert (
        extract_page_text(
            f"<article><p>{FIRST}</article><aside><p>a remark</aside>", trained_model
        )
        == "a remark"
    )
    assert (
        extract_page_text(
            f"<p>{FIRST}", train_extractor(make_df(spark, LABELLED_SCHEMA, []))
        )
        == ""
    )


def test_handles_edge_case_pages_and_extra_columns(spark, model):
    nested_html = (
        "<div><b>" * 20_000 + f"<article><h1>{TITLE}</h1>" + f"<p>{FIRST}" * 5000
    )
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (nested_html, "\n".join([TITLE, *[FIRST] * 5000])),
    ]
    cases += [(f"<p>{FIRST}", FIRST), (f"<p>{FIRST}", FIRST), (FIRST, FIRST)]
    pages_df = make_documents_df(
        spark, [(page, "replaced") for page, _ in cases], LABELLED_SCHEMA
    )
    result_df = extract_main_text(pages_df, model)
    assert collect_sorted_tuples(result_df.select("html", "text")) == sort_rows(cases)
    assert_columns_untouched(result_df, pages_df)
    assert (
        collect_sorted_tuples(
            extract_main_text(make_documents_df(spark, [], LABELLED_SCHEMA), model)
        )
        == []
    )
