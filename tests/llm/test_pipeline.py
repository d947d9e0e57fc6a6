import random

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, generate_words
from tests.support import to_multiset, read_table, collect_rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, folder, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        yield docs


def test_each_stage_removes_only_targeted_content(spark, corpus, tmp_path):
    rng = random.Random(8)
    first, second, third, passage = (
        " ".join(generate_words(rng, length)) for length in (300, 200, 200, 60)
    )
    # The toxic text is synthetic, built from words associated with toxic labels in the sample data.
    texts = {
        1: first,
        2: first,
        3: f"{first} more",
        4: f"{second}\n{passage}",
        5: f"{passage} {third}\n",
    }
    texts |= {6: "you stupid idiot and moron", **dict(enumerate(EDGE_CASE_TEXTS, 10))}
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame(rows + rows[:1], CORPUS_SCHEMA).selectExpr(
        "*", "7 AS score", "8 AS spans", "9 AS kept"
    )
    non_toxic, near_deduped, span_deduped, packed = run_stages(
        spark, docs, corpus, tmp_path
    )
    assert non_toxic.dtypes == near_deduped.dtypes == span_deduped.dtypes == docs.dtypes
    assert to_multiset(non_toxic) == to_multiset(docs.where("doc_id <> 6"))
    assert to_multiset(near_deduped) == to_multiset(
        non_toxic.where("doc_id NOT IN (2, 3)").distinct()
    )
    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in (2, 3, 6)
    } | {5: f"{third}\n"}
    assert to_multiset(span_deduped, "doc_id", "text", "spans") == {
        (*row, 8): 1 for row in expected.items()
    }
    assert span_deduped.where("n_chars <> length(text)").isEmpty()
    assert {doc_id for (doc_id,) in to_multiset(packed, "doc_id")} == expected.keys()


def test_all_stages_handle_empty_input(spark, tiny, tmp_path):
    results = run_stages(
        spark, spark.createDataFrame([], CORPUS_SCHEMA), tiny, tmp_path
    )
    assert [docs.count() for docs in results] == [0] * 4


def test_removes_toxic_and_duplicate_documents_from_sample_data(spark, tiny):
    packed_ids = {
        chunk["doc_id"] for chunk in collect_rows(corpus_pipeline.run(spark, tiny))
    }
    texts = {row["doc_id"]: row["text"] for row in read_table(tiny, "documents")}
    toxic_ids = {row["doc_id"] for row in read_table(tiny, "labels") if row["toxic"]}
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        == pytest.approx(0.8 * len(texts), rel=0.12)
    )
    assert len(packed_ids & toxic_ids) < len(toxic_ids) / 2
