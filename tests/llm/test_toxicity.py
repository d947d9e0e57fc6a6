import random
import zlib

import numpy as np
import pytest

from carryover.llm import queries
from carryover.llm.block_max import BlockMaxIndex
from carryover.llm.toxicity import ToxicityModel
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
)
from tests.support import to_multiset, read_table, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("k", [1, 7, 900])
def test_block_max_top_k_matches_brute_force(k):
    rng = np.random.default_rng(k)
    matrix, query_vectors = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.08) for n in (700, 60)
    )
    index = BlockMaxIndex(
        *np.nonzero(matrix), matrix[matrix > 0].astype(float), 40, block_size=8
    )
    for query in query_vectors:
        scores = matrix @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]
        ]
        actual_rows, actual_scores = index.search(
            np.flatnonzero(query), query[query > 0].astype(float), k
        )
        assert (
            actual_rows.tolist() == expected
            and actual_scores.tolist() == scores[expected].tolist()
        )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(medium, "labels")}
    scored = collect_rows(queries.score_toxicity(spark, medium))
    held_out_ids = {row["doc_id"] for row in scored if row["held_out"]}
    assert held_out_ids == {
        row["doc_id"]
        for row in scored
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    assert not held_out_ids & {
        example["doc_id"] for row in scored for example in row["evidence"]
    }
    eval_rows = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    y_true, y_score, y_pred = np.array(
        [(labels[row["doc_id"]], row["score"], row["predicted"]) for row in eval_rows]
    ).T
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) > 0.9
    assert np.mean((y_score - y_true) ** 2) < 0.015 and y_score.mean() == pytest.approx(
        y_true.mean(), abs=0.015
    )


def test_handles_edge_case_rows_and_invalid_labels(spark):
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, 40, 300) + ["Grmph!", "“blorf”"] * (n % 5 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "w1"),
        (50, "w1 " * 4000 + "GRMPH, blorf " * 100),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "9 AS score", "*", "'x' AS others", "1 AS `a.b`"
    )
    assert to_multiset(model.drop_toxic(docs)) == to_multiset(
        docs.where("NOT doc_id <=> 50")
    )


def test_detects_unseen_inflections_of_toxic_stem(spark):
    rng = random.Random(2)
    texts = [
        " ".join(
            generate_words(rng, 40, 300)
            + [f"blorfen{n}a", f"blorfen{n}b"] * (n % 5 == 0)
        )
        for n in range(200)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(create_documents_df(spark, texts), labels)
    non_toxic = " ".join(generate_words(rng, 40, 300))
    assert to_multiset(
        model.drop_toxic(
            create_documents_df(
                spark, [f"{non_toxic} blorfenest blorfening", non_toxic]
            )
        )
    ) == {(1, non_toxic): 1}


def test_empty_training_set_gives_neutral_scores(spark):
    docs = create_documents_df(spark, ["some text", None])
    model = ToxicityModel.fit(docs.limit(0), spark.createDataFrame([], LABELS_SCHEMA))
    assert [
        (row["score"], row["evidence"]) for row in collect_rows(model.score(docs))
    ] == [(0.5, [])] * 2
    assert model.score(docs.limit(0)).count() == 0
