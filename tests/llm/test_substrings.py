import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carryover.llm.relative_lz import ReferenceBlock
from carryover.llm.substrings import duplicate_spans, remove_duplicate_spans
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    words_of,
)
from tests.support import to_multiset, collect_rows


def get_sliding_windows(words, window):
    return [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]


def covered(words, seen, window):
    return {
        start + i
        for start, ngram in enumerate(get_sliding_windows(words, window))
        if ngram in seen
        for i in range(window)
    }


@settings(max_examples=500, deadline=None)
@given(st.text("ab", max_size=30), st.text("aabbc", max_size=40), st.integers(1, 6))
def test_relative_lz_spans_cover_all_shared_windows(reference, text, window):
    spans = ReferenceBlock(reference).duplicate_spans(text, window)
    actual = [position for start, end in spans for position in range(start, end)]
    assert actual == sorted(
        covered(text, set(get_sliding_windows(reference, window)), window)
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(13, 2), (13, 5000), (4, 12)])
def test_span_removal_matches_sequential_scan(spark, window, vocabulary):
    rng = random.Random(vocabulary)
    boilerplate = generate_words(rng, 30, vocabulary)
    word_lists = [generate_words(rng, 400, vocabulary)]
    for _ in range(150):
        source = rng.choice(word_lists)
        excerpt = source[rng.randrange(len(source)) :][
            : rng.choice([window - 1, window, window + 1, 90])
        ]
        filler = [generate_words(rng, rng.randint(1, 25), vocabulary) for _ in range(2)]
        word_lists.append(
            rng.choice(
                [
                    source,
                    filler[0] + excerpt + filler[1],
                    excerpt + boilerplate,
                    filler[0] + boilerplate + filler[1],
                ]
            )
        )
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)
        for words in word_lists
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    expected, seen = [], set()
    for words in map(words_of, texts):
        removed = covered(words, seen, window)
        expected.append(
            (
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
        seen.update(get_sliding_windows(words, window))
    deduped = remove_duplicate_spans(
        create_documents_df(spark, texts).repartition(5), window, windows_per_block=20
    )
    actual = sorted(collect_rows(deduped), key=lambda row: row["doc_id"])
    assert [
        (row["n_words"], row["n_removed"], words_of(row["text"])) for row in actual
    ] == expected


def test_spans_include_source_document_id(spark):
    docs = spark.createDataFrame(
        [(9, "x a b c y d e f"), (-4, "a b c"), (5, "z d e f")], DOCUMENTS_SCHEMA
    )
    spans = duplicate_spans(docs, window=3)
    assert to_multiset(spans, "doc_id", "start", "end", "source_id") == {
        (9, 1, 4, -4): 1,
        (9, 5, 8, 5): 1,
    }


def test_removes_spans_per_text_when_doc_ids_are_duplicated(spark):
    rows = [
        (1, "a b c"),
        (1, "d e f"),
        (2, "a b c x"),
        (2, "p q r s"),
        (2, "y d e f"),
        (2, "p q r t"),
        (3, "q r s z"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 AS text_hash"
    )
    expected = [
        (1, "a b c"),
        (1, "d e f"),
        (2, "x"),
        (2, "p q r s"),
        (2, "y "),
        (2, "p q r t"),
        (3, "z"),
    ]
    assert to_multiset(
        remove_duplicate_spans(docs, window=3), "doc_id", "text", "text_hash"
    ) == {(*row, 7): 1 for row in expected}


def test_preserves_whitespace_extra_columns_and_edge_case_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na b  c\ty z "),
        (3, "a b c\n"),
        (None, "a b c"),
        (4, None),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 AS start", "'old' AS spans", "0 AS n_words"
    )
    assert to_multiset(
        remove_duplicate_spans(docs, window=3),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "start",
    ) == {
        (1, "a b c", 3, 0, 7): 2,
        (2, " x\n\ny z ", 6, 3, 7): 1,
        (3, "", 3, 3, 7): 1,
        (None, "a b c", 3, 0, 7): 1,
        (4, None, 0, 0, 7): 1,
    }
    assert remove_duplicate_spans(docs.limit(0)).count() == 0
