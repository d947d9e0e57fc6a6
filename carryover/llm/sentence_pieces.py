"""Encode texts to SentencePiece token ids and decode them back, without a shuffle.

The SentencePiece library is only used to load the model and normalize text. Each task splits its texts at word
boundaries and segments the distinct words in one batch (see ``piece_lattice``). The ids match the library's output.

Null text is treated as empty and produces no tokens. Each input row produces one output row, including duplicates
and rows with a null id. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carryover.llm.arrays import (
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from carryover.llm.piece_lattice import Lattice
from carryover.llm.tasks import Columns, select_id_and_text, map_slices
from carryover.llm.words import WordCache

WORD_BOUNDARY_MARKER = "▁"


class PieceCodec:
    """Batch encoder and decoder for one model. Internally, a space represents the word boundary marker."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._adds_mark = self._model.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        self._ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        scores, surfaces = {}, []
        for piece_id in range(len(self._model)):
            piece, packed_id = self._model.id_to_piece(piece_id).replace(
                WORD_BOUNDARY_MARKER, " "
            ), piece_id.to_bytes(4, "little")
            if self._model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = packed_id
            elif (
                self._model.is_control(piece_id)
                or self._model.is_unknown(piece_id)
                or self._model.is_unused(piece_id)
            ):
                surfaces.append(self._model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece], scores[piece] = packed_id, self._model.get_score(
                    piece_id
                )
        if any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError(
                "The model has pieces that span words, so its words cannot be encoded one by one"
            )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_marked = np.array(
            [
                self._model.id_to_piece(piece_id)[0] == WORD_BOUNDARY_MARKER
                for piece_id in range(len(surfaces))
            ]
        )
        self._splits_lines = bool(self._byte_ids) and not any(
            "\n" in piece for piece in scores
        )
        # A BPE model scores pieces by their rank, a unigram model by their log probability.
        self._lattice = Lattice(
            scores, merges=all(score.is_integer() for score in scores.values())
        )
        self._cache = WordCache(self._encode_words, capacity=400_000)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        normalized = [
            self._model.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, text_offsets = from_binary_array(
            pa.array(normalized, pa.large_string()), "u1"
        )
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        if self._splits_lines:
            newlines = np.flatnonzero(data == ord("\n"))
            is_word_start[newlines] = is_word_start[newlines + 1] = True
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, offsets = self._cache.ids(
            to_binary_array(data, word_offsets).view(pa.large_string()),
            np.searchsorted(word_offsets, text_offsets),
        )
        return to_list_array(ids.view("<i4"), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Out-of-vocabulary ids are treated as unknown; invalid UTF-8 becomes U+FFFD."""
        ids, offsets = from_list_array(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        ).astype(np.int32)
        data, byte_offsets = from_binary_array(self._surfaces.take(ids), "u1")
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        if self._adds_mark:
            non_empty = np.flatnonzero(starts < ends)
            first_visible = (
                np.searchsorted(byte_offsets, starts[non_empty], "right") - 1
            )
            starts[non_empty] += self._is_marked[ids[first_visible]]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids_by_word = {
            word: self._ids_of(segments)
            for word, segments in self._lattice.segment(words)
        }
        return [ids_by_word[word] for word in words]

    def _ids_of(self, segments: list[str]) -> bytes:
        """Return packed ids. Unknown characters use byte fallback if available, otherwise one unknown id per run."""
        ids = list(map(self._ids.get, segments))
        if None in ids:
            for index in reversed(
                [index for index, packed_id in enumerate(ids) if packed_id is None]
            ):
                if self._byte_ids:
                    ids[index] = b"".join(
                        self._byte_ids[byte] for byte in segments[index].encode()
                    )
                else:
                    ids[index] = (
                        b""
                        if index and ids[index - 1] is None
                        else self._model.unk_id().to_bytes(4, "little")
                    )
        return b"".join(ids)


def encode_documents(
    docs: DataFrame, model_file: str, verify: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``. ``verify`` adds ``round_trip``: whether decoding restores the text.

    The round trip fails if normalization changes the text, the model lacks a character, or the text contains U+2581.
    """
    model = _broadcast_model(docs, model_file)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = _load_codec(model.value)
        ids = codec.encode(batch["text"])
        return (
            batch["doc_id"],
            ids,
            *([pc.equal(codec.decode(ids), batch["text"])] if verify else []),
        )

    return map_slices(
        select_id_and_text(docs),
        encode_batch,
        "doc_id long, ids array<int>" + ", round_trip boolean" * verify,
    )


def decode_documents(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null lists are treated as empty, null token ids as unknown."""
    model = _broadcast_model(encoded_df, model_file)
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_slices(
        ids_df,
        lambda batch: (batch["doc_id"], _load_codec(model.value).decode(batch["ids"])),
        "doc_id long, text string",
    )


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


@lru_cache(maxsize=1)
def _load_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)
