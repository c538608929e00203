"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_NAMES = (
    "row key hash size origin before total partition rank ordinal variant label votes weight host"
    " n_words Score a.b `"
).split()


def make_documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and any extra columns, in up to 3 partitions."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns with colliding names, which an operator must ignore and pass through."""
    return rows.withColumns(
        dict.fromkeys(CLASHING_NAMES, F.create_map(F.lit("mine"), F.lit(1)))
    )


def assert_keeps_clashing_columns(result: DataFrame, *overwritten: str) -> None:
    """Assert that the ``CLASHING_NAMES`` columns are unchanged, except those in ``overwritten``."""
    row = result.first()
    assert all(
        row[name] == {"mine": 1} for name in CLASHING_NAMES if name not in overwritten
    )


def prose(rng: Random, num_words: int) -> str:
    """Generate random text from a vocabulary large enough to make accidental overlap unlikely."""
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
