"""Fuzzy-match strings within two character edits or one word edit, using equi-joins instead of a cross join.

Each known string is split into segments. Two edits affect at most two segments, so for some pair of segments
the remainder appears unchanged in the other string. The hash of that remainder is the join key. It covers most
of the string, so common words such as "Trading" do not create hot keys, and the number of keys per string is
independent of its length.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.operators.frames import literal_array

MAX_EDITS = 2


def _build_signatures(
    df: DataFrame, blocking_key: str, column: str, segments: int, max_shift: int
) -> DataFrame:
    """Build one ``signature`` per string, pair of excluded segments, and possible change in their lengths."""
    shifts = range(-max_shift, max_shift + 1)
    edit_patterns = [
        {
            "first": first,
            "second": second,
            "middle_shift": first_shift,
            "tail_shift": first_shift + second_shift,
        }
        for first, second in combinations(range(segments), 2)
        for first_shift, second_shift in product(shifts, shifts)
        if abs(first_shift) + abs(second_shift) <= max_shift
    ]

    def segment_start(segment: str) -> str:
        return f"CAST(({segment}) * (size - tail_shift) div {segments} AS INT)"

    head = f"substring({column}, 1, {segment_start('first')})"
    middle_start = segment_start("first + 1")
    middle = f"substring({column}, {middle_start} + middle_shift + 1, {segment_start('second')} - {middle_start})"
    tail = f"substring({column}, {segment_start('second + 1')} + tail_shift + 1)"
    # Repartition explicitly: AQE cannot anticipate the explode below when it coalesces partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (
        df.select(blocking_key, column)
        .dropna()
        .distinct()
        .repartition(num_partitions, column)
    )
    pattern_schema = "first int, second int, middle_shift int, tail_shift int"
    exploded = texts.withColumn("size", F.length(column)).select(
        "*", F.inline(literal_array(edit_patterns, pattern_schema))
    )
    return exploded.selectExpr(
        blocking_key,
        column,
        f"xxhash64(size - tail_shift, first, second, {head}, {middle}, {tail}) AS signature",
    )


def match_by_edit_distance(
    query_df: DataFrame, reference_df: DataFrame, blocking_key: str, segments: int = 8
) -> DataFrame:
    """Return all string pairs that share a ``blocking_key`` and are within ``MAX_EDITS``, with their ``distance``.

    ``query_df`` needs a ``sought`` column and ``reference_df`` a ``known`` column. Edits are counted in code points.
    ``segments`` does not affect the result: higher values produce more join keys but fewer false candidates.
    """
    probes = _build_signatures(query_df, blocking_key, "sought", segments, MAX_EDITS)
    index = _build_signatures(reference_df, blocking_key, "known", segments, 0)
    # Size estimates do not account for the explode, so prevent either side from being broadcast.
    pairs = (
        probes.join(index.hint("merge"), ["signature", blocking_key])
        .drop("signature")
        .distinct()
    )
    return pairs.withColumn(
        "distance", F.levenshtein("sought", "known", MAX_EDITS)
    ).where("distance >= 0")


def match_by_word_edit(
    query_df: DataFrame, reference_df: DataFrame, blocking_key: str
) -> DataFrame:
    """Return all ``sought`` and ``known`` string pairs that share a ``blocking_key`` and differ by at most one word.

    ``rewording`` holds the edit type: 'reordered', or one word 'added', 'dropped' or 'swapped' for another. The join
    key is the sorted word list with at most one word removed; a swap must leave at least two words in common.
    """

    def build_variants(df: DataFrame, column: str) -> DataFrame:
        tokenized = (
            df.select(blocking_key, column)
            .dropna()
            .distinct()
            .withColumn("words", F.sort_array(F.split(column, " ")))
        )
        variants = tokenized.select(
            "*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("left_out")
        ).selectExpr(
            blocking_key,
            column,
            "filter(words, (word, place) -> place <> left_out) AS rest",
            f"left_out >= 0 AS {column}_cut",
        )
        return variants.where("size(rest) > 0")

    probes = build_variants(query_df, "sought")
    index = build_variants(reference_df, "known")
    can_swap = "NOT sought_cut OR size(rest) > 1"
    probes = probes.selectExpr(
        "*", f"explode(if({can_swap}, array(false, true), array(false))) AS known_cut"
    )
    pairs = probes.join(
        index.hint("merge"), [blocking_key, "rest", "known_cut"]
    ).groupBy(blocking_key, "sought", "known")
    edit_type_index = "min(2 * int(sought_cut) + int(known_cut))"
    return pairs.agg(
        F.expr(
            f"array('reordered', 'added', 'dropped', 'swapped')[{edit_type_index}] AS rewording"
        )
    )
