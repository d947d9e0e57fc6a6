"""Cluster error messages by cause, without labels or a predefined number of clusters.

Messages are templates filled in with names and numbers, and their first word is their subject. Within each
subject, rare words are dropped to recover the message pattern (``wording``). Each frequent pattern becomes a
cluster leader unless it is similar to a more frequent leader, and every pattern is assigned to the most similar
leader. A pattern containing every word of a more frequent leader can match it regardless of subject, which
handles prefixes such as "Retry:". Matching is not transitive, so one malformed message cannot merge two clusters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.text import distinct_words, mask_digits
from carryover.operators.frames import union_all
from carryover.operators.groups import aggregate_per_key
from carryover.operators.lineage import materialize
from carryover.plans.staging import Staging
from carryover.reports.staging_health import explode_error_messages

# Minimum share of a subject's errors for a word or pattern to be frequent; allows at most 200 such patterns per subject.
MIN_SUPPORT = 0.005
MIN_SIMILARITY = 0.6


def get_error_texts(import_errors: DataFrame, staging: Staging) -> DataFrame:
    """Return each distinct import and staging error message with its ``source`` and ``error_count``."""
    import_texts = import_errors.selectExpr(
        "'import' AS source", "error_message AS error_text"
    ).dropna()
    staging_texts = explode_error_messages(staging).selectExpr(
        "record_type AS source", "remark AS error_text"
    )
    texts = union_all([import_texts, staging_texts])
    return texts.groupBy("source", "error_text").agg(F.count("*").alias("error_count"))


def _cosine_similarity(left_words: Column, right_words: Column) -> Column:
    """Return the cosine similarity of two sets of words."""
    return F.try_divide(
        F.size(F.array_intersect(left_words, right_words)),
        F.sqrt(F.size(left_words) * F.size(right_words)),
    )


def _filter_frequent(counts: DataFrame, subject_totals: DataFrame) -> DataFrame:
    return counts.join(subject_totals, "subject").where(
        F.col("errors") >= MIN_SUPPORT * F.col("subject_errors")
    )


def _with_message_patterns(texts: DataFrame, subject_totals: DataFrame) -> DataFrame:
    words = texts.select("subject", F.explode("words").alias("word"), "error_count")
    word_counts = words.groupBy("subject", "word").agg(
        F.sum("error_count").alias("errors")
    )
    vocabularies = aggregate_per_key(
        _filter_frequent(word_counts, subject_totals),
        ["subject"],
        F.collect_list("word").alias("vocabulary"),
    )
    pattern = F.array_intersect("words", F.coalesce("vocabulary", "words"))
    return (
        texts.join(vocabularies, "subject", "left")
        .withColumn("wording", pattern)
        .drop("words", "vocabulary")
    )


def _select_cluster_leaders(
    patterns: DataFrame, subject_totals: DataFrame
) -> DataFrame:
    def append_if_dissimilar(acc: Column, candidate: Column) -> Column:
        is_variant = F.exists(
            acc,
            lambda leader: _cosine_similarity(leader.wording, candidate.wording)
            >= MIN_SIMILARITY,
        )
        return F.when(is_variant, acc).otherwise(F.array_append(acc, candidate))

    by_frequency = F.sort_array(
        F.collect_list(
            F.struct((-F.col("errors")).alias("rarity"), "wording", "example")
        )
    )
    candidates = aggregate_per_key(
        _filter_frequent(patterns, subject_totals),
        ["subject"],
        by_frequency.alias("candidates"),
    )
    leaders = F.aggregate(
        "candidates", F.slice("candidates", 1, 0), append_if_dissimilar
    )
    return candidates.select(
        F.col("subject").alias("led_subject"), leaders.alias("leaders")
    )


def _assign_causes(patterns: DataFrame, leaders: DataFrame) -> DataFrame:
    """Label each pattern with its cluster leader's example message, or its own if no leader matches."""
    pattern = F.col("wording")

    def score_leader(leader: Column) -> Column:
        similarity = _cosine_similarity(leader.wording, pattern)
        same_subject = F.col("led_subject") == F.col("subject")
        contains_more_frequent_leader = (
            F.size(F.array_except(leader.wording, pattern)) == 0
        ) & (-leader.rarity > F.col("errors"))
        sort_key = F.struct(
            contains_more_frequent_leader.alias("held"),
            similarity.alias("likeness"),
            leader.example.alias("example"),
        )
        return F.when(
            (similarity >= MIN_SIMILARITY)
            & (same_subject | contains_more_frequent_leader),
            sort_key,
        )

    candidates = patterns.withColumn("led_subject", F.explode_outer(pattern)).join(
        leaders, "led_subject", "left"
    )
    best_match = F.max(F.array_max(F.transform("leaders", score_leader)))
    return aggregate_per_key(
        candidates,
        ["subject", "wording", "errors"],
        F.coalesce(best_match.example, F.max("example")).alias("cause"),
    )


def group_by_cause(texts: DataFrame) -> DataFrame:
    """Cluster the output of ``get_error_texts``, adding ``cause_id``, an example as ``cause``, and the cluster size."""
    words = distinct_words(F.col("error_text"))
    texts = materialize(
        texts.withColumns(
            {"words": words, "subject": F.coalesce(F.get(words, 0), F.lit(""))}
        )
    )
    subject_totals = aggregate_per_key(
        texts, ["subject"], F.sum("error_count").alias("subject_errors")
    )
    texts = materialize(_with_message_patterns(texts, subject_totals))
    masked_text = mask_digits(F.trim("error_text"))
    shortest_text = F.max_by(masked_text, F.struct(-F.length(masked_text), masked_text))
    patterns = aggregate_per_key(
        texts,
        ["subject", "wording"],
        F.sum("error_count").alias("errors"),
        shortest_text.alias("example"),
    )
    causes = materialize(
        _assign_causes(patterns, _select_cluster_leaders(patterns, subject_totals))
    )
    cluster_sizes = aggregate_per_key(
        causes, ["cause"], F.sum("errors").alias("cause_errors")
    )
    return texts.join(
        causes.join(cluster_sizes, "cause"), ["subject", "wording"]
    ).select(
        F.xxhash64("cause").alias("cause_id"),
        "cause",
        "cause_errors",
        "source",
        "error_text",
        "error_count",
    )
