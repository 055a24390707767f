"""Tests for main text extraction. All pages, including their reader comments, are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.crf import ChainModel, TrainingSet
from skyledger.llm.html_blocks import extract_block_features, extract_leaf_blocks
from skyledger.llm.html_extraction import extract_main_text, main_text, train_extractor
from skyledger.llm.html_labels import build_weakly_labelled_pages
from tests.helpers import collect_dicts, make_dataframe, rows
from tests.llm import corpus
from tests.llm.corpus import prose

PAGES_SCHEMA = "page_id long, html string"

TITLE = prose(1, 5)
FIRST = f"{prose(2, 60)}."
SECOND = f"{prose(3, 40)}."
ASIDE = f"{prose(4, 50)}."
MENU = (
    "<ul>" + "".join(f'<li><a href="/">{prose(n, 1)}</a>' for n in range(5)) + "</ul>"
)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}<h2>Next</h2><ul><li>an item<li>one more</ul><p>{SECOND}</p>"
COMMENT_THREAD = f"<p>{ASIDE}</p>" * 12
MAIN_TEXT = "\n\n".join([TITLE, FIRST, "Next", "an item", "one more", SECOND])

MARKUP_TOKENS = [*"<>/!-[]&#;=\"' x1?", "p", "div", "a href", "svg", "CDATA", "h1"]

# Layouts that do not appear in the training data.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}</article>
        <section id="comments"><h2>Replies</h2><article><p>{ASIDE}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>""",
    "classes": f"""<div class="cookie-notice">{ASIDE}<button>OK</button></div>
        <div id="topNav">{MENU}</div><div class="post-content">{ARTICLE}</div>
        <div class="comment-list"><div class="comment-text">{ASIDE}</div></div>""",
    "inserts": f"""<article>{ARTICLE.replace("<h2>", f'<div class="ad">{ASIDE}</div><h2>')}
        <form><label>Your address</label><input></form><footer>Filed here</footer></article>""",
    "wrapped": f"""<body class="has-sidebar"><form id="page"><div class="wrap with-sidebar">
        <nav>{MENU}</nav><article>{ARTICLE}</article><div class="sidebar">{ASIDE}</div>""",
    "bare": f"<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU}</div><div>&copy; Site</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>&copy; Site</table>",
    "outweighed": f"""<div class="layout-sidebar"><article class="post has-comments">{ARTICLE}
        </article></div><div id="comments">{COMMENT_THREAD}</div>""",
    "unnamed replies": f"<main><article>{ARTICLE}</article><div>{COMMENT_THREAD}</div></main>",
    "headed replies": f"<div>{ARTICLE}</div><div><h3>Comments (12)</h3>{COMMENT_THREAD}</div>",
    "teasers": f"<article>{ARTICLE}</article><div>{f'<article><p>{ASIDE}</article>' * 4}</div>",
}


@pytest.fixture(scope="module")
def model(spark):
    def make_page(n):
        body = "".join(
            f"<p>{prose(10 * n + k, 3 + 17 * k)}.</p>" for k in range(1 + n % 6)
        )
        return f"<nav>{MENU}</nav><article><h1>{prose(-n, 6)}</h1>{body}</article><footer>End"

    pages = [(n, make_page(n)) for n in range(40)] + [
        (None, None),
        (41, ""),
        (0, make_page(0)),
    ]
    return train_extractor(
        build_weakly_labelled_pages(make_dataframe(spark, PAGES_SCHEMA, pages))
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;e&gt; &amp;amp; &#x416;&nbsp;f",
            ["ab c d", "<e> &amp; Ж f"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<div>a<div>b</div>c</span></p></div><hr>d", ["a", "b", "c", "d"]),
        ("<svg><svg></svg>hidden</svg><svg/>a<![odd]>b", ["ab"]),
        ("<nav><button>never closed</nav>a", ["a"]),
        (
            '<p>a <span hidden>b <span>c</span> d</span>e<a class="ad" href="/">f</a>',
            ["a e"],
        ),
        ('<p>a<span style="display: none">never closed<p>b</span>c', ["a", "bc"]),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
        pytest.param(f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="overlong"),
    ],
)
def test_extracts_blocks_from_malformed_html(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_TOKENS)))
def test_block_extraction_handles_arbitrary_markup(tokens):
    blocks = extract_leaf_blocks("".join(tokens))
    assert len(extract_block_features(blocks)) == len(blocks)


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    items = [["a"], ["a", "b"], [], ["c"], ["b", "c"]]
    labels = [False, True, True, False, True]
    data = TrainingSet([(items, labels)])

    def count_features(path):
        state_counts = [
            sum(label and name in item for item, label in zip(items, path))
            for name in data.names
        ]
        transition_counts = np.bincount(
            [2 * a + b for a, b in zip(path, path[1:])], minlength=4
        )
        return np.append(state_counts, transition_counts)

    paths = list(product([False, True], repeat=len(items)))
    path_features = np.array([count_features(path) for path in paths])
    for parameters in rng.normal(size=(20, 7)):
        weights = parameters[:3]
        transitions = parameters[3:].reshape(2, 2)
        potentials = np.exp(path_features @ parameters)
        crf = ChainModel(dict(zip(data.names, weights.tolist())), transitions.tolist())
        assert tuple(crf.decode(items)) == paths[potentials.argmax()]
        expected = potentials @ path_features / potentials.sum() - count_features(
            labels
        )
        assert np.append(*data.gradients(weights, transitions)) == pytest.approx(
            expected
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert main_text(LAYOUTS[layout], model) == MAIN_TEXT


def test_extracts_full_main_text_for_every_page(spark, model):
    paragraphs = [f"{prose(n, 20)}." for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        *[(LAYOUTS["semantic"], MAIN_TEXT)] * 2,
        (f"<article><p>{'<p>'.join(paragraphs)}", "\n\n".join(paragraphs)),
    ]
    pages = make_dataframe(spark, "html string, expected string", cases).selectExpr(
        "*", "1 AS text"
    )
    actual = collect_dicts(
        extract_main_text(corpus.with_conflicting_columns(pages), model)
    )
    assert [row["text"] for row in actual] == [text for _, text in cases]
    corpus.assert_conflicting_columns_preserved(actual)


def test_training_labels_determine_main_text(spark, tmp_path):
    labelled_pages = [
        (f"<article>{prose(n, 9)}</article><footer>{n}</footer>", f" {n}\n")
        for n in range(9)
    ]
    model = train_extractor(
        make_dataframe(
            spark, "html string, main_text string", [*labelled_pages, (None, None)]
        )
    )
    model = corpus.round_trip_model(spark, model, tmp_path)
    assert (
        main_text("<article>some words</article><footer>kept</footer>", model) == "kept"
    )


def test_empty_input_returns_no_rows(spark):
    pages = make_dataframe(spark, PAGES_SCHEMA, [])
    assert (
        rows(
            extract_main_text(
                pages, train_extractor(build_weakly_labelled_pages(pages))
            )
        )
        == []
    )
