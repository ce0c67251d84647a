"""Helpers for small test corpora. All generated words and texts are synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so pe".split(),
    "bb": "zür sch ung ach wei dro gef üb".split(),
    "cc": "да но ми ру ка ст ве ло".split(),
}

# Names that collide with the columns operators create.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "Score",
    "kept",
    "line",
    "pos",
    "rank",
    "runs",
    "count",
    "_id",
    "text_hash",
    "fingerprint",
    "length",
    "first",
    "lang_pred",
    "token_ids",
    "quality",
    "held_out",
    "a.b",
)


def generate_text(seed: int, num_words: int = 40, lang: str = "aa") -> str:
    """Generate a single line of random sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, num_words, 9)]
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, a very long text, and duplicate rows and ids."""
    return [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (2, None),
        (3, ""),
        (4, " \t\n\r"),
        (None, generate_text(3)),
        (None, None),
        (-5, "\n".join(generate_text(seed, 200) for seed in range(10, 260))),
        (2**62 + 1, "Ünï çödé\xa0text 😀 \x00 x\u2003y"),
    ]


def create_documents_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from (id, text) rows, adding columns with conflicting names."""
    docs_df = create_df(spark, "doc_id bigint, text string", *rows)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a shared Parquet table as row tuples, without Spark."""
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def read_tokenizer_json(name: str) -> str:
    """Read a public tokenizer file from ``TOKENIZER_DIR``."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()
