"""Synthetic data and helpers for the corpus tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.session import create_local_dataframe

_SYLLABLES = "an el ion ré mo tu sch ka ly or in the ß po ver da".split()

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMN_NAMES = """score predicted kept n_words n_tokens ids key label doc id hash row piece
    length bucket band component component_id keep_id members host content offset text_hash a.b"""


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "\x00 a\xa0b c\x85 😀 中文 é́",
    "same same same same same\nsame\n\n \nsame\n \n",
    generate_prose(0, 60_000),
    "x" * 3000,
    generate_prose(1, 80),
    generate_prose(1, 80),
]
# Rows 9 and 10 have the same text. Append a duplicate row, two null IDs and a reused ID with new text.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (9, generate_prose(1, 80)),
    (None, generate_prose(1, 80)),
    (None, generate_prose(2, 80)),
    (3, "another"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    new_columns = [
        name for name in _CONFLICTING_COLUMN_NAMES.split() if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(new_columns, F.lit("theirs")))


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, EDGE_CASE_ROWS, "doc_id bigint, text string")
    )


def assert_rows_equal(actual_df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates and nulls."""
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
