"""Tests for main text extraction. All pages are synthetic."""

import random
from itertools import compress, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carryover.llm.crf import LinearChainCRF, Item
from carryover.llm.html_blocks import parse_page
from carryover.llm.main_text import block_items, extract_main_text, train_extractor
from tests.llm.support import generate_words
from tests.support import to_multiset

LABELLED_PAGES_SCHEMA = "html string, main_text string"
PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div </div> <h1> <li> <a href=x> </a> <![ <!-- --> <script> <b hidden> &#x <x-y> > word".split()


def generate_sequences(rng, count):
    lengths = [rng.randrange(7) for _ in range(count)]
    return [
        [Item(rng.sample("abcde", 2), rng.randrange(2)) for _ in range(length)]
        for length in lengths
    ]


def path_score(model, items, labels):
    emission = sum(
        model.weights[model.numbers[name]]
        for item in compress(items, labels)
        for name in item.features
    )
    return emission + sum(
        model.transitions[item.boundary][pair]
        for item, pair in zip(items[1:], pairwise(labels))
    )


def test_viterbi_matches_brute_force():
    normal = np.random.default_rng(1).normal
    sequences = generate_sequences(random.Random(1), 60)
    model = LinearChainCRF(
        dict(zip("abcde", range(5))), normal(size=5), normal(size=(2, 2, 2))
    )
    for items, decoded in zip(sequences, model.decode(sequences), strict=True):
        best_score = max(
            path_score(model, items, labels)
            for labels in product((0, 1), repeat=len(items))
        )
        assert path_score(model, items, decoded.tolist()) == pytest.approx(best_score)


def test_fit_maximizes_regularized_log_likelihood():
    rng = random.Random(2)
    sequences = generate_sequences(rng, 40)
    labels = [
        [int("a" in item.features or rng.random() < 0.2) for item in items]
        for items in sequences
    ]

    def objective(model):
        total = -((model.weights**2).sum() + (model.transitions**2).sum()) / 2
        for items, true_labels in zip(sequences, labels):
            scores = [
                path_score(model, items, path)
                for path in product((0, 1), repeat=len(items))
            ]
            total += path_score(model, items, true_labels) - np.logaddexp.reduce(
                np.array(scores, float)
            )
        return total

    fitted = LinearChainCRF.fit(sequences, labels, boundaries=2)
    normal = np.random.default_rng(2).normal
    for _ in range(10):
        weights = fitted.weights + normal(0, 0.05, 5)
        transitions = fitted.transitions + normal(0, 0.05, (2, 2, 2))
        assert objective(
            LinearChainCRF(fitted.numbers, weights, transitions)
        ) < objective(fitted)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<p>&lt;f&gt;&nbsp;&#233;&amp;amp;",
            ["a bc d e", "<f> é&amp;"],
        ),
        (
            "<title>t</title><script>var p = '</p>';</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d<hr>e</div>", list("abcde")),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button>",
            ["b"],
        ),
        ("<div><select><option>a</div>b & c <a href='cut off", ["b & c"]),
        ("plain R&D", ["plain R&D"]),
    ],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3), max_size=20))
def test_feature_extraction_handles_arbitrary_markup(fragments):
    page = parse_page(" ".join(fragments))
    assert len(block_items(page)) == len(page.blocks)


def generate_labelled_page(rng):
    def generate_text(max_words):
        return " ".join(generate_words(rng, rng.randint(3, max_words)))

    title, *paragraphs = [
        generate_text(8),
        *(generate_text(60) for _ in range(rng.randint(1, 6))),
    ]
    advert = f"<div class=ad>{generate_text(30)}</div>"
    body = "".join(
        f"<p>{paragraph}</p>{rng.choice(['', advert])}" for paragraph in paragraphs
    )
    html = f"<nav><a href=/>{generate_text(4)}</a></nav><div class=post><h1>{title}</h1>{body}</div>"
    html += f"<div id=comments><p>{generate_text(200)}</div><footer>{generate_text(20)}</footer>"
    return html, "\n\n".join([title, *paragraphs])


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark):
    rng = random.Random(3)
    training, held_out = (
        [generate_labelled_page(rng) for _ in range(count)] for count in (80, 30)
    )
    model = train_extractor(
        spark.createDataFrame(
            [*training, (None, "x"), ("<p>x", None)], LABELLED_PAGES_SCHEMA
        )
    )
    long_html = (
        "<div class=post><h1>Long</h1>" + "<p>Some words.</p>" * 5000 + "<div>" * 5000
    )
    cases = [
        *held_out,
        held_out[0],
        (None, ""),
        ("", ""),
        (long_html, "Long" + "\n\nSome words." * 5000),
    ]
    pages = spark.createDataFrame(
        [(None, None, html) for html, _ in cases], PAGES_SCHEMA
    ).selectExpr("*", "1 AS text")
    assert to_multiset(extract_main_text(pages, model), "text") == to_multiset(
        [{"text": text} for _, text in cases]
    )
    assert extract_main_text(pages.limit(0), model).count() == 0
    untrained = train_extractor(spark.createDataFrame([], LABELLED_PAGES_SCHEMA))
    assert to_multiset(extract_main_text(pages, untrained), "text") == {
        ("",): len(cases)
    }
