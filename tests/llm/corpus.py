"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lapledger.runtime.session import create_literal_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba ke li mo nu ra se ti vo wu é sha an or".split()
_VOCABULARY = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 4))
    for seed in range(3000)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "  two   spaced\twords \n",
    "It's THEY'RE we'll 'd 1234 56.7 -- <s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y",
    "naïve cafe\u0301 ÀÉÎÕÜ ßíÿ ΟΔΟΣ İstanbul 東京 🂡🙂 ▁mark ▁▁",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00zero\ufeff \u0301",
    "a" * 3000,
    " " * 700 + "x" + "\n" * 40 + "=" * 333,
    "same line\nsame line\n\n\nsame line\r\n \n \n",
]


def make_prose(seed: int, n_words: int) -> str:
    """Generate prose-like text with thirty words per line."""
    words = random.Random(seed).choices(_VOCABULARY, k=n_words)
    return "\n".join(
        " ".join(words[start : start + 30]).capitalize() + "."
        for start in range(0, n_words, 30)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with randomly chosen words replaced or deleted."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"new{seed}x{edit_index}"])
    return " ".join(words)


def make_noise(seed: int, length: int) -> str:
    """Generate a random string of characters that tokenizers handle in different ways."""
    return "".join(
        random.Random(seed).choices(
            "aaeeinrst  \n\t'.,!01AZéß東🙂▁\u00a0\u0301", k=length
        )
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns or, in upper case, with the input's."""
    extra_columns = [
        *names,
        "carried",
        *(name.upper() for name in df.columns),
        "odd `name.1",
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def records(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()
