"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.tokens import DEFAULT_VOCABULARY
from tests.building import make_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGE_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "doc_id": "bigint",
}
BENCHMARK_COLUMNS = {"item_id": "bigint", "text": "string"}
LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "One",
    "nul\0byte and\x0bvertical\x0ctabs",
    "ÉTÉ naïve straße İstanbul non\xa0breaking em \x85 next",
    "﻿日本語のテキスト。\U0001f4e6 \U0001f4e6, é",
    "it's  they'll\n\n we're , . 'd <|endoftext|>  <|endoftext|>,x ",
]
SYLLABLES = {
    "en": "th er ing ou wh ly an sh ed".split(),
    "fr": "eau oi é ment que è ai elle ç".split(),
    "de": "sch ung keit ü ß ch ver tz ei".split(),
}


def make_prose(seed: object, num_words: int, language: str = "en") -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(repr(seed))
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words) + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame. Tuples fill the leading columns, and the rest are null."""
    return make_df(spark, DOCUMENT_COLUMNS, rows)


def make_pages(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    return make_df(spark, PAGE_COLUMNS, rows)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's own columns."""
    return df.withColumns({name: F.lit("theirs") for name in column_names.split()})


@cache
def tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(
    text: str | None, eos_token_id: int, name: str = DEFAULT_VOCABULARY
) -> list[int]:
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]
