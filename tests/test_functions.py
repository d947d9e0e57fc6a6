from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from carryover.functions import dates, text
from carryover.functions.labels import all_matching_labels, first_matching_label
from tests.support import configured


def values(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def string_literal(value):
    return F.lit(value).cast("string")


def test_like_prefix_supports_wildcards_but_not_escapes(spark):
    cases = {
        ("PO12", "PO1"): True,
        ("PO12", "PO_"): True,
        ("PO12", "%2"): True,
        ("PO12", "PO3"): False,
        ("PO12", "po1"): False,
        ("PO12", "PO12_"): False,
        ("P\\O12", "P\\_"): True,
        ("P_12", "P\\_"): False,
        ("P\\", "_\\"): True,
        ("P\n1", "P_1"): True,
        ("Pé1", "P_1"): True,
        ("PX1", "P._"): False,
        ("PO12", None): None,
    }
    assert values(
        spark,
        *[
            text.like_prefix(string_literal(value), string_literal(prefix))
            for value, prefix in cases
        ],
    ) == tuple(cases.values())


def test_text_functions_treat_null_as_empty_string(spark):
    df = spark.sql("SELECT 7L AS id, CAST(NULL AS STRING) AS name")
    result_df = df.select(
        text.format_template("No {id} of {name}."),
        text.concat_text(F.lit("0"), F.col("name")),
    )
    assert tuple(result_df.first()) == ("No 7 of .", "0")


def test_error_message_splitting_digit_masking_and_tokenization(spark):
    message = string_literal(" a 12 | |\tb 3-45| Été été ")
    assert values(
        spark,
        text.split_error_message(message),
        text.mask_digits(message),
        text.distinct_words(message),
    ) == (
        ["a 12", "\tb 3-45", "Été été"],
        " a # | |\tb #-#| Été été ",
        ["a", "b", "été"],
    )


def test_date_predicates_differ_only_at_end_boundary(spark):
    noon = dates.timestamp_ntz_lit(datetime(2024, 6, 28, 12))
    df = spark.range(1).select(
        F.lit(None).cast("timestamp_ntz").alias("start_date"), noon.alias("end_date")
    )
    result_df = df.select(
        dates.is_effective_at(noon),
        dates.is_on_or_before_end(noon),
        dates.is_before_end(noon),
    )
    assert tuple(result_df.first()) == (True, True, False)


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamps = {
        "start": datetime(2024, 3, 10, 1, 30),
        "stop": datetime(2024, 3, 10, 3, 30, 0, 250_000),
    }
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.range(1).withColumns(
            {
                name: dates.timestamp_ntz_lit(timestamp)
                for name, timestamp in timestamps.items()
            }
        )
        result = df.select(
            dates.seconds_between("start", "stop"), dates.year_month("start")
        ).first()
    assert tuple(result) == (Decimal("7200.25"), "2024-03")


def test_labels_skip_null_conditions(spark):
    conditions = {
        "a": F.lit(None).cast("boolean"),
        "b": F.lit(True),
        "c": F.lit(False),
        "d": F.lit(True),
    }
    assert values(
        spark, first_matching_label(conditions), all_matching_labels(conditions)
    ) == ("b", ["b", "d"])
