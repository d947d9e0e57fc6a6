"""Pack tokenized documents into fixed-length sequences using first-fit decreasing bin packing.

A document is split only when necessary, into full-length chunks and one shorter remainder. Chunks are then hashed
into groups of a few thousand, and each group is packed independently. At that size, the extra waste compared with
packing the whole corpus at once is under 0.1%, and no task holds more than one group at a time.

Token ids are stored as binary values of little-endian uint32, the layout that training data loaders memory-map.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carryover.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_binary_array,
)
from carryover.llm.tasks import Columns, select_id_and_text, map_groups, map_slices
from carryover.llm.words import WordCache, split_words

CAPACITY = 2048
DOCUMENTS_PER_GROUP = 2048

_WORDS_PER_CALL = 32
# A rare word, inserted between words so that the encoded token ids can be split by word.
_WORD_SEPARATOR = "^"


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and the item's offset in that bin."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"No bin has room for an item of size {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Place items in the given order and return each item's bin index and offset."""
    tree = CapacityTree(len(sizes), capacity)
    return [tree.place(size) for size in sizes]


def tokenize_and_chunk(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``.
    A null or empty text yields only ``end_id``. Every row is a separate document, including duplicates and rows
    with a null id. Other columns are ignored, and empty input gives empty output.
    """
    broadcast_definition = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _encoder(broadcast_definition.value)(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        doc_indices = lengths_to_parent_indices(chunk_counts)
        starts = concat_ranges(0, chunk_counts) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        return (
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            to_binary_array(ids, lengths_to_offsets(lengths)),
        )

    return map_slices(
        select_id_and_text(docs_df),
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def group_count(
    docs_df: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of groups to use when packing the documents."""
    return docs_df.count() // documents_per_group + 1


def pack_pieces(
    chunks_df: DataFrame, groups: int, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks (``doc_id``, ``start``, ``length``), preserving other columns.

    Sequence ids are unique but not consecutive. Ties in length are broken by ``doc_id`` and ``start``, so the
    result depends on the seed and the number of groups, not on the input partitioning.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    passthrough_columns = chunks_df.columns

    def pack_group(group: pa.Table) -> Columns:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = np.array(first_fit(group["length"].to_pylist(), capacity)).T
        return (
            *group.select(passthrough_columns).columns,
            bins * groups + group["sequence_id"].to_numpy(),
            offsets,
        )

    # The grouping key is the id of the group's first sequence. Full-length chunks fill a sequence in any group, so
    # chunks are hashed individually, which prevents long documents from skewing group sizes.
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "length")
    keyed_df = chunks_df.withColumn("sequence_id", F.pmod(chunk_hash, F.lit(groups)))
    schema = f"{chunks_df.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return map_groups(keyed_df, "sequence_id", pack_group, schema)


def assemble_sequences(
    packed_df: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return ``ids``, the unpadded length ``n_tokens``, and ``piece_lengths`` (for masking) per ``sequence_id``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_ids = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        F.col("pieces.length").alias("piece_lengths"),
    )


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts as flat token ids and offsets, cached for the life of the Python worker.

    A tokenizer that discards whitespace encodes each word independently, so only distinct words need encoding.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return array(
            "I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        ).tobytes()

    def encode_words(words: list[str]) -> Iterator[bytes]:
        """Encode words in batches to amortize call overhead, or one by one if the separator split is ambiguous."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL]
            parts = encode(f" {_WORD_SEPARATOR} ".join(word_batch)).split(
                separator_bytes
            )
            is_valid_split = len(parts) == len(word_batch) and not any(
                len(part) % 4 for part in parts
            )
            yield from parts if is_valid_split else map(encode, word_batch)

    separator_bytes = encode(_WORD_SEPARATOR)
    probe = " One  two,\tthree\n\n4 5\r\x0b\x0csix's "
    if not separator_bytes or encode(probe) != b"".join(map(encode, probe.split())):
        return lambda texts: from_binary_array(
            pa.array(map(encode, texts.to_pylist()), pa.large_binary()), "<u4"
        )
    cache = WordCache(encode_words)
    return lambda texts: cache.ids(*split_words(texts))
