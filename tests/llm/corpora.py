"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Row = tuple[int | None, str | None]

SYLLABLES = (
    "an ber co de en fi ga ho in ju ka lo mi ne or pa qui re st tu ver wo".split()
)

# Fragments on which tokenizers and splitters tend to differ.
EDGE_CASE_FRAGMENTS = [
    *"aaabeilrstvdm'''   \n\t\r\x0b\x0c\x1c\x00.,!?-#<|>019AZ",
    *"éèßİΣςǅ̣́  　​﻿²Ⅷ٣中文한하😀𝒳\U00010d50",
    *("'s", "'re", "'ll", "'VE", "the", "ing", "tion", "  ", "\n\n", "...", "<s>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "size shard slot score digest ids group range copy chunk region pivot weight start length "
    "features prediction probability pii _key _part _features _margin _score _row _first _place"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words of one to three syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_texts(count: int, longest: int = 40, seed: int = 0) -> list[str]:
    """Build random strings of up to `longest` edge-case fragments each."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, longest)))
        for _ in range(count)
    ]


def make_edge_case_documents() -> list[Row]:
    """Build rows with nulls, blanks, ties, duplicates, extreme IDs and long texts with and without spaces."""
    rng = random.Random(1)
    typical_text = generate_text(rng, 80)
    long_text = generate_text(rng, 12_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, "One"),
        (5, typical_text),
        (5, typical_text),
        (6, typical_text),
        (7, generate_text(rng, 60)),
        (7, generate_text(rng, 70)),
        (None, typical_text),
        (None, None),
        (None, long_text),
        (8, long_text),
        (8, long_text),
        (9, "a" * 40_001),
        (10, "中文😀é" * 4000),
        (-(2**63), generate_text(rng, 55)),
        (2**63 - 1, generate_text(rng, 55)),
        *enumerate(make_edge_case_texts(30), start=20),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    docs_df = make_df(spark, "doc_id long, text string", rows)
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def read_document_rows(data_dir: str) -> list[Row]:
    """Read the documents table in `data_dir` as (doc_id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return [*zip(table["doc_id"], table["text"])]
