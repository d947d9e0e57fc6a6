import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from carryover.llm import queries
from carryover.llm.piece_lattice import Lattice
from carryover.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, get_tokenizer_path
from tests.support import to_multiset, read_table, collect_rows


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(Path(model_file).read_bytes())


def test_unigram_segmentation_matches_brute_force():
    rng = random.Random(3)
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("abc", repeat=length)
    ]
    scores = {
        word: -rng.uniform(1, 9)
        for word in words[1:121]
        if len(word) == 1 or rng.random() < 0.4
    }

    def get_segmentations(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in get_segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    expected = {
        word: max(get_segmentations(word), key=lambda path: sum(map(scores.get, path)))
        for word in words
    }
    assert dict(Lattice(scores, merges=False).segment(words)) == expected
    assert dict(Lattice({"ab": -1.0}, merges=False).segment(["?ab?"])) == {
        "?ab?": ["?", "ab", "?"]
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(max_size=30) | st.text("aaeelnst  \n=-▁", max_size=60), max_size=5)
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encoding_matches_sentencepiece_on_sample_data(spark, small, library):
    actual = collect_rows(queries.encode_sentence_pieces(spark, small))
    expected = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_table(small, "documents")
    }
    assert {row["doc_id"]: row["ids"] for row in actual} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in actual
    )


def test_edge_case_rows_round_trip(spark, model_file):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr("*", "1 AS ids")
    decoded = decode_documents(encode_documents(docs, model_file), model_file)
    assert to_multiset(decoded) == to_multiset(docs.fillna(""), "doc_id", "text")
    assert (
        decode_documents(
            encode_documents(docs.limit(0), model_file), model_file
        ).count()
        == 0
    )


def test_decodes_special_and_invalid_token_ids(codec, library):
    id_sequences = [[1, 264, 2], [35, 264], [0, 264], [264, 200, 264], [], [2]]
    assert codec.decode(pa.array(id_sequences)).to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]
    assert codec.decode(pa.array([None, [None], [-1], [10**6]])).to_pylist() == [
        "",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
    ]
