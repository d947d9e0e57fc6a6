"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading and trailing  blanks \n",
    "no\u00a0break\u2003em\x1cfield\x85next and\x00nul",
    "Größe ΟΔΟΣ İstanbul e\u0301 \u0301mark 汉字 🙂 it's 12,345.6",
    "<|endoftext|> in<|startoftext|>side <s> </s> <0x41>",
    "x" * 5000,
    "again " * 3000,
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, length, vocabulary=5000):
    """Return ``length`` random words sampled from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def generate_texts(count, longest=300, seed=1):
    rng = random.Random(seed)
    return [
        " ".join(generate_words(rng, rng.randint(1, longest))) for _ in range(count)
    ]


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
