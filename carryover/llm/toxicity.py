"""Score text toxicity with a k-nearest-neighbour (kNN) classifier over labelled examples.

Neighbours are ranked by exact TF-IDF cosine similarity, using a block-max index. With a full vocabulary, topic and
language dominate the similarity and outweigh a few insults. The vocabulary is therefore limited to terms associated
with the toxic label, and each term's IDF is scaled by the strength of that association (supervised term weighting;
Debole and Sebastiani, 2003). Votes are calibrated to probabilities by Platt scaling, fitted on out-of-fold scores:
each example's fold is excluded from both the vocabulary and the index.

The model size is bounded by ``max_examples`` and ``max_terms``, and the model is broadcast. Document frequencies are
computed over the whole corpus, and scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_list_array,
)
from carryover.llm.block_max import BlockMaxIndex
from carryover.llm.optimize import minimize
from carryover.llm.tasks import (
    Columns,
    select_id_and_text,
    apply_with_passthrough,
    map_slices,
    materialize_and_clean_shuffle,
    with_computed_columns,
)
from carryover.llm.term_vectors import TermCounts, TermWeights, count_terms
from carryover.operators.groups import top_n_per_key

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
MAX_TERMS = 4096
NEIGHBOURS = 15

_FOLDS = 5
# Critical value of the log-likelihood ratio test at p = 0.025.
_MIN_ASSOCIATION = 5.02
# Long texts contain almost any term by chance, so a text counts fully only with one occurrence per this many words.
_WORDS_PER_FULL_USE = 300
# Minimum fraction of the way from the prior to 1 that a term must raise P(toxic). With enough examples, common words
# narrowly pass the significance test; their weight is negligible, but they would make most examples match every query.
_MIN_LIFT = 0.25
_WORD_COUNT_WEIGHT = 0.15
_PRIOR_VOTES = 0.5
_MAX_EVIDENCE_EXAMPLES = 3
_SCORE_SCHEMA = "score double, evidence array<struct<doc_id long, cosine double, toxic_share double>>"


@dataclass(frozen=True)
class _Examples:
    doc_ids: np.ndarray
    toxic: np.ndarray
    folds: np.ndarray
    counted: TermCounts


class _KnnIndex:
    """A kNN index of examples. Identical vectors share one entry, with their smallest id and up to k votes."""

    def __init__(
        self,
        weights: TermWeights,
        examples: _Examples,
        train_mask: np.ndarray,
        neighbours: int,
    ) -> None:
        self.weights = weights
        self._neighbours = neighbours
        vectors = weights.vectors(examples.counted)
        _, first_indices, group_ids, group_sizes = np.unique(
            vectors.first_equal()[train_mask], True, True, True
        )
        unique_rows = np.flatnonzero(train_mask)[first_indices]
        # Put examples with the same fraction of vocabulary terms in the same blocks to keep block-max bounds tight.
        order = np.argsort(
            vectors.weights[vectors.offsets[unique_rows + 1] - 1], kind="stable"
        )
        self.doc_ids = examples.doc_ids[unique_rows[order]]
        self._votes = np.minimum(group_sizes[order], neighbours)
        self.toxic_shares = (
            np.bincount(group_ids, examples.toxic[train_mask]) / group_sizes
        )[order]
        self._prior = (examples.toxic[train_mask].sum() + 1) / (train_mask.sum() + 2)
        lengths = np.diff(vectors.offsets)[unique_rows[order]]
        entries = concat_ranges(vectors.offsets[unique_rows[order]], lengths)
        self._index = BlockMaxIndex(
            lengths_to_parent_indices(lengths),
            vectors.dimensions[entries],
            vectors.weights[entries],
            len(weights.terms) + 1,
        )

    def vote(
        self, term_counts: TermCounts, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, list]:
        """Return each text's log odds, from votes weighted by squared cosine similarity, and its nearest examples."""
        vectors = self.weights.vectors(term_counts)
        unique_rows, inverse = np.unique(
            vectors.first_equal()[selection], return_inverse=True
        )
        vote_shares = np.zeros(len(unique_rows))
        evidence = []
        for i, row in enumerate(unique_rows):
            hits, cosines = self._index.search(*vectors.entries(row), self._neighbours)
            votes = cosines**2 * self._votes[hits]
            toxic = self.toxic_shares[hits]
            vote_shares[i] = (votes @ toxic + _PRIOR_VOTES * self._prior) / (
                votes.sum() + _PRIOR_VOTES
            )
            evidence.append(
                list(
                    zip(
                        self.doc_ids[hits[:_MAX_EVIDENCE_EXAMPLES]].tolist(),
                        cosines.tolist(),
                        toxic.tolist(),
                    )
                )
            )
        return np.log(vote_shares / (1 - vote_shares))[inverse], [
            evidence[i] for i in inverse
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN toxicity classifier whose log odds are calibrated by ``slope`` and ``intercept``."""

    jury: _KnnIndex
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        neighbours: int = NEIGHBOURS,
    ) -> ToxicityModel:
        """Fit on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1), sampled by hash.

        Other label values and labels with no matching document are ignored. Duplicate texts and labels count once,
        as toxic if any duplicate is toxic. With no examples, every text scores 0.5.
        """
        texts = select_id_and_text(docs)
        sample = _sample_examples(texts, labels, max_examples)
        selected = _select_discriminative_terms(sample, max_terms).toArrow()
        terms = selected["term"].to_numpy().view(np.uint64)
        held_out_folds = selected["left_out"].to_numpy()
        vocabulary, term_indices = np.unique(terms, return_inverse=True)
        weights = (
            _compute_idf(texts, vocabulary)[term_indices]
            * selected["relevance"].to_numpy()
        )
        examples = _collect_examples(sample, vocabulary)

        def build_index(held_out_fold: int) -> _KnnIndex:
            indices = np.flatnonzero(held_out_folds == held_out_fold)
            indices = indices[np.argsort(terms[indices])]
            term_weights = TermWeights(
                terms[indices], weights[indices], _WORD_COUNT_WEIGHT
            )
            return _KnnIndex(
                term_weights, examples, examples.folds != held_out_fold, neighbours
            )

        log_odds = np.zeros(len(examples.folds))
        for fold in range(_FOLDS):
            log_odds[examples.folds == fold], _ = build_index(fold).vote(
                examples.counted, examples.folds == fold
            )
        return cls(build_index(_FOLDS), *_platt_scaling(log_odds, examples.toxic))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text as a whole is toxic, and ``evidence``, its nearest examples.

        The score depends only on the text; null or empty text scores like any text with no vocabulary terms. Every
        row is scored, including duplicates. Other columns pass through unless named ``score`` or ``evidence``.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            model = broadcast_model.value
            log_odds, evidence = model.jury.vote(
                count_terms(batch["text"].fill_null(""), model.jury.weights.terms)
            )
            return _sigmoid(model.slope * log_odds + model.intercept), evidence

        return with_computed_columns(
            docs.withColumn("text", F.make_valid_utf8("text")),
            score_batch,
            _SCORE_SCHEMA,
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        return apply_with_passthrough(
            docs, lambda df: self.score(df).where(F.col("score") < threshold)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts and assign each to a fold."""
    valid_labels = labels.selectExpr(
        "CAST(doc_id AS BIGINT)", "CAST(toxic AS INT)"
    ).where("toxic IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = texts.join(
        F.broadcast(deduped_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)),
        "doc_id",
    )
    examples = labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return materialize_and_clean_shuffle(
        examples.withColumn("fold", F.pmod(F.hash("text"), F.lit(_FOLDS)))
    ).rows


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> DataFrame:
    """Select the terms most associated with the toxic label for each ``left_out`` fold (``_FOLDS`` means none)."""
    count_cols = [f"texts_{cell}" for cell in range(2 * _FOLDS)]

    def count_by_fold_and_label(batch: pa.RecordBatch) -> Columns:
        term_counts = count_terms(batch["text"])
        cell = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        terms, term_indices = np.unique(term_counts.terms, return_inverse=True)
        weights = np.minimum(
            term_counts.counts
            * _WORDS_PER_FULL_USE
            / term_counts.lengths[term_counts.rows],
            1,
        )
        # Binary fractions sum exactly, so the vocabulary does not depend on summation order.
        weights = np.ceil(weights * 256) / 256
        table = np.bincount(
            cell[term_counts.rows] * len(terms) + term_indices,
            weights,
            len(count_cols) * len(terms),
        )
        return terms.view(np.int64), *table.reshape(len(count_cols), len(terms))

    cell_sizes = dict(sample.groupBy(F.expr("2 * fold + toxic")).count().collect())

    def build_contingency(held_out_fold: int) -> Column:
        fields = [F.lit(held_out_fold).alias("left_out")]
        for label, name in enumerate(["clean", "toxic"]):
            train_cells = [
                2 * fold + label for fold in range(_FOLDS) if fold != held_out_fold
            ]
            fields.append(
                sum(F.sum(count_cols[cell]) for cell in train_cells).alias(name)
            )
            fields.append(
                F.lit(
                    float(sum(cell_sizes.get(cell, 0) for cell in train_cells))
                ).alias(f"all_{name}")
            )
        return F.struct(*fields)

    counts = map_slices(
        sample,
        count_by_fold_and_label,
        ", ".join(["term long", *(f"{col} float" for col in count_cols)]),
    )
    tables = counts.groupBy("term").agg(
        F.array(*map(build_contingency, range(_FOLDS + 1))).alias("tables")
    )
    candidates = tables.select("term", F.inline("tables")).where(
        "toxic > 1 AND toxic * all_clean > clean * all_toxic"
    )
    split_log_likelihood = _log_likelihood("toxic", "clean") + _log_likelihood(
        "all_toxic - toxic", "all_clean - clean"
    )
    prior = F.expr("all_toxic / (all_toxic + all_clean)")
    lift = (F.col("toxic") + prior) / F.expr("toxic + clean + 1") - prior
    scored = candidates.where(lift >= _MIN_LIFT * (1 - prior)).select(
        "term",
        "left_out",
        (2 * (split_log_likelihood - _log_likelihood("all_toxic", "all_clean"))).alias(
            "association"
        ),
        F.pow(lift, 2).alias("relevance"),
    )
    significant_terms = scored.where(F.col("association") >= _MIN_ASSOCIATION)
    return top_n_per_key(
        significant_terms,
        ["left_out"],
        [F.desc("association"), "term"],
        max_terms,
        "rank",
    )


def _log_likelihood(toxic_expr: str, clean_expr: str) -> Column:
    """Return the Bernoulli log-likelihood of the toxic and clean counts at their observed rate."""
    total = F.expr(f"{toxic_expr} + {clean_expr}")
    return sum(
        F.zeroifnull(count * F.ln(F.try_divide(count, total)))
        for count in map(F.expr, (toxic_expr, clean_expr))
    )


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all texts."""

    def count_docs(batch: pa.RecordBatch) -> Columns:
        return np.unique(
            np.searchsorted(vocabulary, count_terms(batch["text"], vocabulary).terms),
            return_counts=True,
        )

    counts = (
        map_slices(texts.select("text"), count_docs, "place long, texts long")
        .groupBy("place")
        .sum("texts")
        .toArrow()
    )
    doc_frequencies = np.bincount(
        counts[0].to_numpy(), counts[1].to_numpy(), len(vocabulary)
    )
    return np.log((texts.count() + 1) / (doc_frequencies + 1)) + 1


def _collect_examples(sample: DataFrame, vocabulary: np.ndarray) -> _Examples:
    def extract_features(batch: pa.RecordBatch) -> Columns:
        term_counts = count_terms(batch["text"], vocabulary)
        offsets = lengths_to_offsets(
            np.bincount(term_counts.rows, minlength=len(batch))
        )
        list_cols = to_list_array(
            term_counts.terms.view(np.int64), offsets
        ), to_list_array(term_counts.counts, offsets)
        return (
            batch["doc_id"],
            batch["toxic"],
            batch["fold"],
            term_counts.lengths,
            *list_cols,
        )

    schema = "doc_id long, toxic int, fold int, words long, terms array<long>, counts array<int>"
    table = map_slices(sample, extract_features, schema).toArrow().sort_by("doc_id")
    (terms, offsets), (counts, _) = from_list_array(table["terms"]), from_list_array(
        table["counts"]
    )
    term_counts = TermCounts(
        lengths_to_parent_indices(np.diff(offsets)),
        terms.view(np.uint64),
        counts,
        table["words"].to_numpy(),
    )
    return _Examples(
        *(table[name].to_numpy() for name in ("doc_id", "toxic", "fold")), term_counts
    )


def _platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept, with weak L2 regularization towards the identity (1, 0)."""
    features = np.stack([log_odds, np.ones(len(log_odds))], axis=1)
    identity_params = np.array([1.0, 0.0])

    def loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ (identity_params + delta)
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + 0.05 * (
            delta @ delta
        )
        return loss, (_sigmoid(logits) - labels) @ features + 0.1 * delta

    return identity_params + minimize(loss_and_gradient, 2)
