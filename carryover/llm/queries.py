"""Queries that run each operator on its full input table with production parameters.

``folder`` contains the tables as ``<table>.parquet``: ``documents`` (doc_id, text), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizers are loaded from
``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm import (
    minhash,
    packing,
    sentence_pieces,
    sharding,
    substrings,
    toxicity,
    warc,
)
from carryover.llm.graph_search import GraphIndex
from carryover.llm.impact_search import exact_top_k
from carryover.llm.tasks import select_id_and_text
from carryover.session import scratch_path

SHARDS = 16
NEAR_DUPLICATES = minhash.MinHash(shingle_words=4)
END_OF_DOCUMENT = 1
CAPTURE_TIME = datetime(2024, 6, 28, 12)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 3 = 1")
    model = toxicity.ToxicityModel.fit(
        docs_df, read_table(spark, folder, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scored_df = model.score(docs_df.select("doc_id", "text"))
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document a shard and slot across 16 shards of roughly equal byte size."""
    manifest_df = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return manifest_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class, using 4-word shingles and a Jaccard threshold of 0.8."""
    return minhash.near_duplicate_classes(
        read_table(spark, folder, "documents"), NEAR_DUPLICATES
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and a digest of the remaining words."""
    cleaned_df = substrings.remove_duplicate_spans(
        select_id_and_text(read_table(spark, folder, "documents"))
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pack_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's sequence id and offset."""
    return build_packing_manifest(read_table(spark, folder, "documents"), tokenizer_dir)


def build_token_chunks(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the chunks to pack, each with its token ids and their checksum."""
    chunks_df = packing.tokenize_and_chunk(
        docs_df, _tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), END_OF_DOCUMENT
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign chunks to sequences, dropping the token ids first to avoid shuffling them."""
    return packing.pack_pieces(
        build_token_chunks(docs_df, tokenizer_dir).drop("ids"),
        packing.group_count(docs_df),
    )


def encode_sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether they round-trip to the original text."""
    model_path = _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    encoded_df = sentence_pieces.encode_documents(
        read_table(spark, folder, "documents"), model_path, verify=True
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


def search_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 10 neighbours by integer inner product for every 100th embedding, excluding itself."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return exact_top_k(embeddings_df, embeddings_df.where("vec_id % 100 = 0"), k=10)


def search_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Use a graph index to find 20 approximate nearest neighbours for every 20th embedding, excluding itself."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return GraphIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id % 20 = 0"), k=20
    )


def archive_pages(
    spark: SparkSession, folder: str, captured: datetime = CAPTURE_TIME
) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory, then read back each record's metadata."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir, captured)
    page_id_expr = (
        "try_cast(regexp_extract(fields['{}'], '^<urn:page:(.*)>$') AS BIGINT)".format
    )
    # A revisit record has no payload, only the length and digest of the payload it refers to.
    if_response_expr = "if(fields['warc-type'] = 'response', {}, {})".format
    return warc.read_archives(spark, archive_dir).records.selectExpr(
        page_id_expr("warc-record-id") + " AS page_id",
        if_response_expr(
            "octet_length(payload)", "CAST(http_fields['content-length'] AS BIGINT)"
        )
        + " AS payload_bytes",
        if_response_expr(
            "sha2(payload, 256)", "split_part(fields['warc-payload-digest'], ':', 2)"
        )
        + " AS payload_digest",
        "fields['warc-type'] AS record_type",
        page_id_expr("warc-refers-to") + " AS refers_to",
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
