"""Link legacy vendors, people and items to master records that were renumbered in the target.

Records that kept their number provide labeled examples of how names differ between the systems. They are
hashed into small blocks and matched by name alone, with half placed in a different block from their true
match to simulate unmatched records. A classifier trained on these blocks predicts whether similar names refer
to the same entity, and is then applied to the unlinked records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.learning.models import (
    fit_logistic,
    save_model,
    report_metrics,
    with_probability,
)
from carryover.operators.groups import distinct_keys, top_n_per_key, aggregate_per_key
from carryover.operators.lineage import materialize, store
from carryover.operators.similarity import match_by_word_edit, match_by_edit_distance
from carryover.session import run_concurrently
from carryover.sources.workspace import Workspace

MODEL = "master_links"
ENTITY_TYPES = ("vendor", "person", "item")
MIN_MATCH_PROBABILITY = 0.5

_NUM_BLOCKS = 20
_NUM_HOLDOUT_BLOCKS = 4
_UNLINKED_BLOCK = -1
_FEATURES = ("edits", "figures")


def _get_normalized_names(masters: DataFrame) -> DataFrame:
    """Return the current and historical names of each master record, normalized to uppercase alphanumeric words."""
    normalized_name = F.trim(F.regexp_replace(F.upper("name"), r"[^\p{L}\p{N}]+", " "))
    number = F.when(F.isnotnull("code"), F.concat_ws("/", "code", "code2"))
    linkable = masters.where(F.col("kind").isin(*ENTITY_TYPES)).select(
        "kind", "master_id", "code", "code2", "name"
    )
    return linkable.withColumns({"number": number, "plain": normalized_name})


def _assign_blocks(
    names: DataFrame, other_names: DataFrame, block_id: Column
) -> DataFrame:
    """Assign ``block_id`` to records whose number exists in the other system, and the unlinked block to the rest."""
    block_lookup = distinct_keys(other_names, "kind", "number").withColumn(
        "pool", block_id
    )
    blocked_names = (
        names.where("plain <> ''")
        .join(block_lookup, ["kind", "number"], "left")
        .fillna({"pool": _UNLINKED_BLOCK})
    )
    return materialize(
        blocked_names.withColumn("block", F.struct("kind", "pool")).distinct()
    )


def _build_candidate_pairs(legacy: DataFrame, target: DataFrame) -> DataFrame:
    """Build fuzzy-matched name pairs and their features within each block; ``label`` is 1 if they share a number."""
    legacy = legacy.selectExpr("block", "number", "plain AS sought")
    target = target.selectExpr("block", "number", "plain AS known")
    true_matches = (
        legacy.join(target, ["block", "number"])
        .selectExpr("block", "sought", "known", "1 AS label")
        .distinct()
    )
    join_keys = ["block", "sought", "known"]
    pairs = match_by_edit_distance(legacy, target, "block", segments=4).join(
        match_by_word_edit(legacy, target, "block"), join_keys, "full"
    )
    same_digits = (
        "regexp_replace(sought, '[^0-9]', '') = regexp_replace(known, '[^0-9]', '')"
    )
    return pairs.join(true_matches, join_keys, "full").selectExpr(
        "block",
        "sought",
        "known",
        "levenshtein(sought, known) AS distance",
        "coalesce(label, 0) AS label",
        "concat(block.kind, ' ', coalesce(string(distance), rewording)) AS edits",
        f"concat(block.kind, ' ', {same_digits}) AS figures",
    )


def _compute_precision_recall(scored: DataFrame) -> dict[str, float | None]:
    """Compute precision and recall. True matches too dissimilar to be candidates count as false negatives."""
    is_predicted_match = F.isnotnull("edits") & (
        F.col("chance") >= MIN_MATCH_PROBABILITY
    )
    is_true_match = F.col("label") == 1
    true_positives = F.count_if(is_predicted_match & is_true_match)
    (metrics,) = scored.agg(
        F.try_divide(true_positives, F.count_if(is_predicted_match)).alias("precision"),
        F.try_divide(true_positives, F.count_if(is_true_match)).alias("recall"),
    ).collect()
    return metrics.asDict()


def _resolve_one_to_one_links(
    pairs: DataFrame, legacy: DataFrame, target: DataFrame
) -> DataFrame:
    """Resolve name pairs to master records, linking each record at most once.

    A name shared by several records is ambiguous, so those records are linked only if the first segment
    of their numbers matches.
    """

    def prepare_join_side(
        masters: DataFrame, prefix: str, name_column: str
    ) -> DataFrame:
        unlinked = masters.where(F.col("pool") == _UNLINKED_BLOCK)
        name_counts = aggregate_per_key(
            unlinked, ["kind", "plain"], F.count_distinct("master_id").alias("holders")
        )
        return unlinked.join(name_counts, ["kind", "plain"]).selectExpr(
            "kind",
            f"plain AS {name_column}",
            "explode(array(code, if(holders = 1, '', NULL))) AS evidence",
            f"master_id AS {prefix}_id",
            f"number AS {prefix}_number",
            f"name AS {prefix}_name",
        )

    links = (
        pairs.withColumn("kind", F.col("block.kind"))
        .join(prepare_join_side(legacy, "legacy", "sought"), ["kind", "sought"])
        .join(
            prepare_join_side(target, "target", "known"), ["kind", "known", "evidence"]
        )
    )
    columns = [
        "legacy_id",
        "legacy_number",
        "legacy_name",
        "target_id",
        "target_number",
        "target_name",
    ]
    for key in ("legacy_id", "target_id"):
        links = top_n_per_key(
            links,
            ["kind", key],
            [F.desc("chance"), F.desc("evidence"), *columns],
            1,
            "place",
        )
    return links.select("kind", *columns, "distance", "chance")


def propose_links(workspace: Workspace) -> DataFrame:
    """Propose links between unlinked legacy and target master records that meet ``MIN_MATCH_PROBABILITY``.

    The model is saved in the workspace with its precision and recall on the holdout blocks.
    """
    legacy_names = _get_normalized_names(workspace.read("legacy_masters"))
    target_names = _get_normalized_names(workspace.read("target_masters"))
    legacy_block_id = F.pmod(F.xxhash64("number"), F.lit(_NUM_BLOCKS))
    target_block_id = F.pmod(
        legacy_block_id + F.pmod(F.hash("number"), F.lit(2)), F.lit(_NUM_BLOCKS)
    )
    legacy, target = run_concurrently(
        workspace.spark,
        lambda: _assign_blocks(legacy_names, target_names, legacy_block_id),
        lambda: _assign_blocks(target_names, legacy_names, target_block_id),
    )
    block_id = F.col("block.pool")
    is_training = (block_id >= _NUM_HOLDOUT_BLOCKS) & F.isnotnull("edits")
    pairs = store(
        _build_candidate_pairs(legacy, target), training=F.count_if(is_training)
    )
    if pairs.metrics["training"]:
        fitted_model = fit_logistic(
            pairs.rows.where(is_training),
            _FEATURES,
            1 / pairs.metrics["training"],
            slots=2**10,
        )
        scored = with_probability(
            pairs.rows, save_model(workspace, MODEL, fitted_model), "chance"
        )
        report_metrics(
            workspace,
            MODEL,
            _compute_precision_recall(
                scored.where(block_id.between(0, _NUM_HOLDOUT_BLOCKS - 1))
            ),
        )
    else:
        scored = pairs.rows.withColumn("chance", F.lit(0.0))
    return _resolve_one_to_one_links(
        scored.where(
            (block_id == _UNLINKED_BLOCK) & (F.col("chance") >= MIN_MATCH_PROBABILITY)
        ),
        legacy,
        target,
    )
