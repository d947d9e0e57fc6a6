"""Deduplicate passages that already occur in an earlier document, using relative Lempel-Ziv parsing.

Documents are factored greedily against reference blocks from documents with smaller ids, and long factors become
duplicate spans (see ``relative_lz``). Every document is both parsed and used as a reference. Nearly all blocks yield
no long factor for a given document, and two fingerprint passes prune them without missing any span:

1. A window's anchor (minimizer) is the minimum hash of its shorter n-grams. Identical windows have the same anchor,
   and adjacent windows usually share one. Only runs of windows whose anchors occur in another document become blocks.
2. Each window of a block is paired with an earlier block that has the same fingerprint, and the block is parsed
   against all of its paired blocks. The number of parses is thus linear, not quadratic, in a passage's copies.

Fingerprints only select candidate blocks. Spans come from exact word comparison.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    is_run_start,
)
from carryover.llm.fingerprints import Occurrences, map_shared_occurrences
from carryover.llm.relative_lz import ReferenceBlock
from carryover.llm.tasks import (
    Columns,
    select_id_and_text,
    apply_with_passthrough,
    map_slices,
    materialize_and_clean_shuffle,
    with_computed_columns,
)
from carryover.llm.words import WordSpans

WINDOW = 13
WINDOWS_PER_BLOCK = 512

_BYTES_PER_WORD = 5
_TEXT_KEY = ["doc_id", "text_hash"]


def duplicate_spans(
    docs: DataFrame, window: int = WINDOW, windows_per_block: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Return word ranges (``doc_id``, ``start``, ``end``) whose windows also occur in the earlier ``source_id``.

    The ranges may overlap and together cover exactly the words of all such windows. Repeats within one document are
    ignored, as are rows with a null text or id. Duplicate rows count once. Different texts with the same id are not
    deduplicated against each other, and ``text_hash`` distinguishes their spans.
    """
    texts_df = select_id_and_text(docs).where("doc_id IS NOT NULL")
    estimated_words = (
        texts_df.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        // _BYTES_PER_WORD
    )
    runs_df = map_shared_occurrences(
        texts_df,
        partial(_find_anchors, window=window),
        2 * estimated_words // (_anchor_candidate_count(window) + 1),
        lambda shared, _: (shared.doc_id, shared.place),
        "doc_id long, stretch long",
    )
    candidates_df = texts_df.join(
        runs_df.groupBy("doc_id").agg(F.collect_set("stretch").alias("stretches")),
        "doc_id",
    )
    split_blocks = partial(
        _split_into_blocks, window=window, windows_per_block=windows_per_block
    )
    deduplicated_df = candidates_df.withColumn(
        "text_hash", F.xxhash64("text")
    ).dropDuplicates(_TEXT_KEY)
    blocks_df = map_slices(
        deduplicated_df,
        split_blocks,
        "doc_id long, text_hash long, start long, windows long, text string",
    )
    materialized = materialize_and_clean_shuffle(
        blocks_df, windows=F.zeroifnull(F.sum("windows"))
    )

    pairs_df = map_shared_occurrences(
        materialized.rows,
        partial(_fingerprint_windows, window=window),
        materialized.metrics["windows"],
        _pair_with_source_blocks,
        "doc_id long, start long, source_id long, source_start long",
    )
    references_df = materialized.rows.selectExpr(
        "doc_id AS source_id", "start AS source_start", "text AS reference"
    )
    text_pairs_df = (
        pairs_df.distinct()
        .join(materialized.rows, ["doc_id", "start"])
        .join(references_df, ["source_id", "source_start"])
    )
    schema = "doc_id long, text_hash long, start long, end long, source_id long"
    return materialize_and_clean_shuffle(
        map_slices(text_pairs_df, partial(_find_duplicate_spans, window=window), schema)
    ).rows


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW, windows_per_block: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Remove each row's ``duplicate_spans`` from ``text``, and add ``spans``, ``n_words`` and ``n_removed``.

    Each span is removed with its trailing whitespace; other whitespace is preserved. Null text stays null, and fully
    duplicated text becomes empty. Other columns pass through unless an output column of the same name replaces them.
    """
    spans_df = duplicate_spans(docs, window, windows_per_block)
    text_spans_df = spans_df.groupBy(_TEXT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    df = docs.drop("spans").withColumn("text", F.make_valid_utf8("text"))
    join_condition = (df["doc_id"] == text_spans_df["doc_id"]) & (
        F.xxhash64(df["text"]) == text_spans_df["text_hash"]
    )
    joined_df = df.join(text_spans_df, join_condition, "left").select(
        df["*"], text_spans_df["spans"]
    )
    return with_computed_columns(
        joined_df, _remove_spans, "text string, n_words long, n_removed long"
    )


def without_duplicate_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Like ``remove_duplicate_spans``, but return only the input columns, regardless of their names."""
    return apply_with_passthrough(docs, partial(remove_duplicate_spans, window=window))


def _anchor_candidate_count(window: int) -> int:
    """Return the number of candidate n-grams for a window's anchor; each is about half the window length."""
    return window - max(window // 2, 1) + 1


def _find_anchors(batch: pa.RecordBatch, window: int) -> Occurrences:
    """Return one occurrence per run of windows with the same anchor. ``place`` packs the run's start and length."""
    words = WordSpans(batch["text"])
    num_candidates = _anchor_candidate_count(window)
    hashes = words.sequence_hashes(window - num_candidates + 1)
    min_hashes = hashes.copy()
    for shift in range(1, num_candidates):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    window_starts = np.flatnonzero(words.remaining >= window)
    offsets = run_offsets(min_hashes[window_starts], words.owners[window_starts])
    run_starts = window_starts[offsets[:-1]]
    row_indices = words.owners[run_starts]
    packed_runs = (run_starts - words.offsets[row_indices]) << 32 | np.diff(offsets)
    return Occurrences(
        min_hashes[run_starts], batch["doc_id"].to_numpy()[row_indices], packed_runs
    )


def _split_into_blocks(
    batch: pa.RecordBatch, window: int, windows_per_block: int
) -> Columns:
    """Merge adjacent runs and split them into blocks, which overlap so that each window fits entirely in one."""
    words = WordSpans(batch["text"])
    packed_runs, offsets = from_list_array(batch["stretches"])
    starts = packed_runs >> 32
    starts, ends = _merge_spans(
        words,
        offsets,
        starts,
        starts + (packed_runs & 0xFFFFFFFF),
        words.counts - window + 1,
    )
    block_counts = -(-(ends - starts) // windows_per_block)
    block_starts = (
        np.repeat(starts, block_counts)
        + concat_ranges(0, block_counts) * windows_per_block
    )
    window_counts = np.minimum(
        np.repeat(ends, block_counts) - block_starts, windows_per_block
    )
    byte_slices = map(
        slice,
        words.starts[block_starts].tolist(),
        words.ends[block_starts + window_counts + window - 2].tolist(),
    )
    row_indices = words.owners[block_starts]
    data = words.data.tobytes()
    keys = batch.select(_TEXT_KEY).take(row_indices).columns
    return (
        *keys,
        block_starts - words.offsets[row_indices],
        window_counts,
        [data[byte_slice] for byte_slice in byte_slices],
    )


def _fingerprint_windows(blocks: pa.RecordBatch, window: int) -> Occurrences:
    words = WordSpans(blocks["text"])
    is_full_window = words.remaining >= window
    doc_ids, starts = (
        blocks[column].to_numpy()[words.owners[is_full_window]]
        for column in ("doc_id", "start")
    )
    return Occurrences(words.sequence_hashes(window)[is_full_window], doc_ids, starts)


def _pair_with_source_blocks(shared: Occurrences, sources: Occurrences) -> Columns:
    """Pair blocks with source blocks from earlier documents, dropping consecutive duplicate pairs."""
    columns = shared.doc_id, shared.place, sources.doc_id, sources.place
    mask = is_run_start(*columns) & (sources.doc_id < shared.doc_id)
    return [column[mask] for column in columns]


def _find_duplicate_spans(batch: pa.RecordBatch, window: int) -> Columns:
    get_reference_block = lru_cache(maxsize=64)(
        lambda reference: ReferenceBlock(reference.split())
    )
    texts, references = (
        batch[column].cast(pa.large_binary()).to_pylist()
        for column in ("text", "reference")
    )
    matches = [
        (row_index, *span)
        for row_index, (text, reference) in enumerate(zip(texts, references))
        for span in get_reference_block(reference).duplicate_spans(text.split(), window)
    ]
    row_indices, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    block_starts = batch["start"].to_numpy()[row_indices]
    return (
        *batch.select(_TEXT_KEY).take(row_indices).columns,
        block_starts + starts,
        block_starts + ends,
        batch["source_id"].take(row_indices),
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = WordSpans(batch["text"].fill_null(""))
    spans = batch["spans"].flatten()
    offsets = lengths_to_offsets(
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    starts, ends = _merge_spans(
        words, offsets, *(bound.to_numpy() for bound in spans.flatten()), words.counts
    )
    row_indices = words.owners[starts]
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.text_ends[row_indices]
    )
    part_starts = np.sort(np.concatenate([words.text_starts, span_byte_ends])).tolist()
    part_ends = np.sort(
        np.concatenate([words.starts[starts], words.text_ends])
    ).tolist()
    data = words.data.tobytes()
    retained_parts = pa.array(
        [data[start:end] for start, end in zip(part_starts, part_ends)], pa.string()
    )
    parts_by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)) + 1),
        retained_parts,
    )
    texts = pc.if_else(
        batch["text"].is_valid(), pc.binary_join(parts_by_text, ""), None
    )
    return (
        texts,
        words.counts,
        np.bincount(row_indices, ends - starts, len(batch)).astype(np.int64),
    )


def _merge_spans(
    words: WordSpans,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Clip each text's spans to its limit and merge overlapping or adjacent ones. Return batch-relative word indices."""
    row_indices = lengths_to_parent_indices(np.diff(offsets))
    starts = starts + words.offsets[row_indices]
    ends = np.minimum(ends, limits[row_indices]) + words.offsets[row_indices]
    order = np.flatnonzero(starts < ends)
    order = order[np.argsort(starts[order])]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = is_run_start(row_indices[order]) | (starts > np.roll(max_ends, 1))
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]
