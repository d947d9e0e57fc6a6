import random
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carryover.operators.constraints import (
    require_max_bytes,
    require_not_null,
    violation_messages,
)
from carryover.operators.groups import concat_distinct_per_key, latest_per_key
from carryover.operators.lineage import short_lived_results, store
from carryover.operators.lookup import lookup_unique_match, classify_match_count
from carryover.operators.ordered import SLICE, RunningWindow, assign_sequential_ids
from carryover.operators.ranges import EvenSplit, IdRange
from carryover.operators.similarity import match_by_edit_distance
from carryover.session import run_concurrently
from tests.brute_force import edit_distance
from tests.support import to_multiset, configured, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_unique_match_distinguishes_missing_from_ambiguous(spark):
    df = spark.createDataFrame([("one",), ("two",), ("none",), (None,)], "name string")
    masters_df = spark.createDataFrame(
        [("ONE", 1), ("TWO", 2), ("TWO", 2), (None, 3)], "name string, id long"
    )
    result_df = lookup_unique_match(
        df, masters_df, {"upper(name)": "name"}, {"found": "id"}, "matches"
    )
    assert set(
        to_multiset(result_df.select("name", "found", classify_match_count("matches")))
    ) == {
        ("one", 1, "found"),
        ("two", None, "ambiguous"),
        ("none", None, "missing"),
        (None, None, "missing"),
    }


def test_latest_per_key_keeps_ties_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, 7), (1, 7), (2, 1), (None, 9)], "key long, id long"
    )
    assert to_multiset(latest_per_key(df, ["key"], "id")) == {(1, 7): 2, (2, 1): 1}


def test_concat_distinct_matches_truncated_full_concatenation(spark):
    texts = [chr(0x4E00 + offset) for offset in range(900)] + ["\U0001f600", "～", None]
    df = spark.createDataFrame(
        [(1, text) for text in texts * 2] + [(2, None)], "key long, text string"
    )
    full_text = " |".join(sorted(filter(None, texts)))
    assert set(
        to_multiset(concat_distinct_per_key(df, ["key"], "text", " |", 1000))
    ) == {(1, full_text[:1000]), (2, None)}


def test_violation_messages_list_all_failed_constraints(spark):
    df = spark.createDataFrame(
        [(1, "abc"), (None, "éé"), (2, None)], "id long, note string"
    )
    violations_df = df.select(
        violation_messages([require_not_null("id"), require_max_bytes("note", 3)])
    )
    assert to_multiset(violations_df) == {
        (None,): 2,
        ("id is missing; note is longer than 3 bytes",): 1,
    }


def test_store_collects_metrics_for_empty_dataframe(spark):
    stored = store(spark.range(5).where("id > 9"), greatest=F.max("id"))
    assert (stored.count, stored.metrics, stored.rows.count()) == (
        0,
        {"greatest": None},
        0,
    )


def test_short_lived_results_deletes_only_results_stored_in_scope(spark):
    retained = store(spark.range(3))
    with short_lived_results(spark):
        (files,) = run_concurrently(
            spark, lambda: store(spark.range(3)).rows.inputFiles()
        )
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert retained.rows.count() == 3


@given(st.integers(-(2**61), 2**61), st.integers(0, 2**61), st.integers(1, 40))
def test_even_split_ranges_are_contiguous_and_cover_all_ids(low, span, num_parts):
    ranges = [
        EvenSplit(low, low + span, num_parts).part(part_no)
        for part_no in range(1, num_parts + 1)
    ]
    assert ranges[0].low == low and ranges[-1].high >= low + span
    assert all(
        current.low == previous.high + 1
        for previous, current in zip(ranges, ranges[1:])
    )


def test_even_split_assigns_ids_to_ranges(spark):
    split = EvenSplit(1, 10, 3)
    assert [split.part(part_no) for part_no in (1, 2, 3)] == [
        IdRange(1, 4),
        IdRange(5, 8),
        IdRange(9, 12),
    ]
    parts = [
        row[0]
        for row in spark.range(0, 14, numPartitions=1)
        .select(split.part_of("id"))
        .collect()
    ]
    assert parts == [None, 1, 1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3, None]


def test_sequential_ids_are_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(-30_000, 30_000, 3)
    numbered = to_multiset(assign_sequential_ids(df, "id", "number", first=5 * 10**9))
    assert sorted(number for _, number in numbered) == list(
        range(5 * 10**9, 5 * 10**9 + 20_000)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3", **NO_COALESCE_CONF}):
        assert (
            to_multiset(
                assign_sequential_ids(
                    df.repartition(5), "id", "number", first=5 * 10**9
                )
            )
            == numbered
        )


def test_running_window_splits_skewed_key_with_exact_results(spark):
    rng = random.Random(1)
    groups = {
        key: [rng.randint(-9, 99) for _ in range(2000 if key == 7 else 20)]
        for key in range(30)
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    window = RunningWindow(["key"], ["place"])
    with configured(spark, NO_COALESCE_CONF):
        sliced_df = window.slice(
            spark.createDataFrame(rows, "key long, place long, value long")
        )
        result = collect_rows(
            window.earlier_max(
                window.earlier_sum(sliced_df, F.col("value"), "sum"),
                F.col("value"),
                "max",
            )
        )
    expected = {
        (key, position, running_sum, running_max)
        for key, values in groups.items()
        for position, running_sum, running_max in zip(
            range(len(values)),
            [0, *accumulate(values)],
            [None, *accumulate(values, max)],
        )
    }
    assert set(to_multiset(result, "key", "place", "sum", "max")) == expected
    assert len({row[SLICE] for row in result if row["key"] == 7}) >= 5


@pytest.mark.parametrize("segments", [3, 8])
def test_match_by_edit_distance_agrees_with_brute_force(spark, segments):
    rng = random.Random(segments)
    alphabet = "abé\U0001f600 "

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    candidates = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(14)] * 6 + [40, 300]
    }
    queries = {apply_random_edits(text) for text in sorted(candidates) * 2}
    pairs_df = match_by_edit_distance(
        spark.createDataFrame(
            [(1, text) for text in [*queries, None]] + [(2, "ab")],
            "block int, sought string",
        ),
        spark.createDataFrame(
            [(1, text) for text in [*candidates, *candidates]],
            "block int, known string",
        ),
        "block",
        segments,
    )
    distances = (
        (a, b, edit_distance(a, b))
        for a in queries
        for b in candidates
        if abs(len(a) - len(b)) <= 2
    )
    assert to_multiset(pairs_df, "sought", "known", "distance") == dict.fromkeys(
        (pair for pair in distances if pair[2] <= 2), 1
    )
