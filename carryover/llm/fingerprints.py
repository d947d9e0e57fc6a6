"""Find fingerprints shared across documents when there are too many occurrences to use one Spark row for each.

Occurrences are shuffled as packed binary columns, with one row per input batch and fingerprint bucket. A globally
frequent fingerprint is also frequent within batches, so each batch sends only its lowest document id to that
fingerprint's bucket. The other documents are matched against that one under a salted fingerprint. This prevents
bucket skew even when a passage appears in a large fraction of the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carryover.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from carryover.llm.tasks import Columns, map_groups, map_slices

_OCCURRENCES_PER_BUCKET = 1_500_000
_MIN_BUCKETS = 16
_OCCURRENCE_DTYPES = ("<u8", "<i8", "<i8")


class Occurrences(NamedTuple):
    """Parallel arrays of fingerprints, their document ids and their positions within those documents."""

    fingerprint: np.ndarray
    doc_id: np.ndarray
    place: np.ndarray

    def take(self, indexer: np.ndarray) -> Occurrences:
        """Select occurrences by index array or boolean mask."""
        return Occurrences(*(column[indexer] for column in self))


def map_shared_occurrences(
    df: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], Occurrences],
    estimated_count: int,
    map_fn: Callable[[Occurrences, Occurrences], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the occurrences whose fingerprint appears in more than one document.

    ``extract_fn`` returns the occurrences in a batch of rows, and ``estimated_count`` is their approximate total
    across all batches. ``map_fn`` receives the shared occurrences, each paired with an occurrence of the same
    fingerprint. If an earlier document contains the fingerprint, at least one pairing is with an earlier document.
    """
    num_buckets = max(estimated_count // _OCCURRENCES_PER_BUCKET + 1, _MIN_BUCKETS)

    def partition_batch(batch: pa.RecordBatch) -> Columns:
        occurrences = extract_fn(batch)
        shared_idx, first_idx = _match_first_occurrences(occurrences)
        in_first_doc = np.ones(len(occurrences.doc_id), bool)
        in_first_doc[shared_idx] = (
            occurrences.doc_id[shared_idx] == occurrences.doc_id[first_idx]
        )
        salt = mix64(occurrences.doc_id[first_idx].astype(np.uint64))
        salted = occurrences.take(shared_idx)._replace(
            fingerprint=mix64(occurrences.fingerprint[shared_idx] + salt)
        )
        output = Occurrences(
            *map(np.concatenate, zip(occurrences.take(in_first_doc), salted))
        )
        bucket_ids = (output.fingerprint % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        offsets = run_offsets(bucket_ids[order])
        return bucket_ids[order[offsets[:-1]]], *(
            to_binary_array(column, offsets) for column in output.take(order)
        )

    def match_bucket(bucket: pa.Table) -> Columns:
        occurrences = Occurrences(
            *(
                from_binary_array(bucket[name], dtype)[0]
                for name, dtype in zip(Occurrences._fields, _OCCURRENCE_DTYPES)
            )
        )
        return map_fn(*map(occurrences.take, _match_first_occurrences(occurrences)))

    bucketed = map_slices(
        df,
        partition_batch,
        "bucket long, fingerprint binary, doc_id binary, place binary",
    )
    return map_groups(bucketed, "bucket", match_bucket, schema)


def _match_first_occurrences(occurrences: Occurrences) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of shared occurrences and, for each, its first match with the lowest ``doc_id``."""
    order = np.argsort(occurrences.fingerprint)
    offsets = run_offsets(occurrences.fingerprint[order])
    doc_ids = occurrences.doc_id[order]
    min_doc_ids = np.minimum.reduceat(doc_ids, offsets[:-1])
    shared_runs = np.flatnonzero(
        min_doc_ids != np.maximum.reduceat(doc_ids, offsets[:-1])
    )
    run_lengths = np.diff(offsets)[shared_runs]
    shared_idx = order[concat_ranges(offsets[shared_runs], run_lengths)]
    run_idx = lengths_to_parent_indices(run_lengths)
    in_first_doc = occurrences.doc_id[shared_idx] == min_doc_ids[shared_runs][run_idx]
    first_idx = np.full(len(shared_runs), len(order))
    np.minimum.at(first_idx, run_idx[in_first_doc], shared_idx[in_first_doc])
    input_order = np.argsort(shared_idx)
    return shared_idx[input_order], first_idx[run_idx[input_order]]
