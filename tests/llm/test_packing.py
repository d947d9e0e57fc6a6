import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carryover.llm import packing, queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_tokenizer_path,
    generate_texts,
)
from tests.support import to_multiset, read_table, collect_rows

WORD_BPE = "word_bpe_49k.json"


def check_sequence_lengths(chunks, capacity):
    """Assert that each sequence's chunks are contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert all(length <= capacity for length in sequence_lengths.values())
    return list(sequence_lengths.values())


@pytest.mark.parametrize("count", [0, 1, 2, 3, 64, 65, 500])
def test_first_fit_matches_linear_scan(count):
    sizes = random.Random(count).choices(range(1, 101), k=count)
    bin_loads = [0] * count
    expected = []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 100)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert packing.first_fit(sizes, 100) == expected


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_concatenated_chunks_match_full_text_token_ids(spark, name):
    texts = EDGE_CASE_TEXTS + generate_texts(60) + ["x^2 ^ ^^ y"]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    chunks_df = packing.tokenize_and_chunk(
        create_documents_df(spark, texts),
        get_tokenizer_path(name),
        end_id=1,
        capacity=128,
    )
    chunks = collect_rows(packing.pack_pieces(chunks_df, groups=3, capacity=128))
    actual = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert (
            chunk["start"] == len(actual[chunk["doc_id"]])
            and len(chunk["ids"]) == 4 * chunk["length"]
        )
        actual[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert actual == dict(enumerate(expected))
    assert all(chunk["doc_tokens"] == len(actual[chunk["doc_id"]]) for chunk in chunks)
    check_sequence_lengths(chunks, 128)


def test_packs_sample_data_with_low_padding(spark, small):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    chunks = collect_rows(queries.pack_documents(spark, small))
    ids_by_doc = {
        row["doc_id"]: tokenizer.encode(row["text"]).ids + [1]
        for row in read_table(small, "documents")
    }
    for chunk in chunks:
        expected_ids = ids_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
    sequence_lengths = check_sequence_lengths(chunks, 2048)
    assert (
        sum(sequence_lengths)
        == sum(map(len, ids_by_doc.values()))
        > 0.995 * 2048 * len(sequence_lengths)
    )


def test_packing_is_independent_of_partitioning(spark):
    docs = create_documents_df(spark, generate_texts(200))
    assert to_multiset(
        queries.build_packing_manifest(docs.repartition(7))
    ) == to_multiset(queries.build_packing_manifest(docs.coalesce(1)))


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    packed = spark.createDataFrame(
        [
            (0, 2, 1, to_bytes(7)),
            (0, 0, 2, to_bytes(5, 6)),
            (1, 0, 4, to_bytes(1, 2, 3, 4)),
        ],
        "sequence_id long, offset long, length long, ids binary",
    )
    assert collect_rows(
        packing.assemble_sequences(packed, pad_id=9, capacity=8).orderBy("sequence_id")
    ) == [
        {
            "sequence_id": 0,
            "ids": to_bytes(5, 6, 7, 9, 9, 9, 9, 9),
            "n_tokens": 3,
            "piece_lengths": [2, 1],
        },
        {
            "sequence_id": 1,
            "ids": to_bytes(1, 2, 3, 4),
            "n_tokens": 4,
            "piece_lengths": [4],
        },
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, None)], DOCUMENTS_SCHEMA
    ).selectExpr("*", "7 AS length")
    assert to_multiset(
        queries.build_packing_manifest(docs), "doc_id", "length", "offset"
    ) == {
        (1, 2, 0): 1,
        (1, 2, 2): 1,
        (None, 1, 4): 1,
    }
    assert queries.build_packing_manifest(docs.limit(0)).count() == 0
