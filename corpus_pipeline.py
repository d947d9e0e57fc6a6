"""Build training sequences from raw documents: toxicity filtering, MinHash and substring deduplication, and packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. See the operators in ``carryover.llm`` for how nulls, empty values, duplicate rows
and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.minhash import drop_near_duplicates
from carryover.llm.packing import group_count, pack_pieces
from carryover.llm.queries import read_table, build_token_chunks
from carryover.llm.substrings import without_duplicate_spans
from carryover.llm.tasks import materialize_and_clean_shuffle
from carryover.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop documents scoring 0.7 or higher."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 13-word span found in an earlier document and recompute ``n_chars``. No rows are dropped."""
    deduped = without_duplicate_spans(docs)
    return (
        deduped.withColumn("n_chars", F.char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk an offset in a 2048-token sequence."""
    packed = pack_pieces(build_token_chunks(docs), group_count(docs))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir)).rows
    return docs
