"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key Digest word bits salt place kept size taken score fingerprint origin extent group draw blob path label "
    "held_out spans data host lane lanes section formatted ids n_words vector range a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples and add the `CONFLICTING_COLUMNS`."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, full_rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_subset_of_input(result: DataFrame, docs: DataFrame) -> list:
    """Assert that `result` has the input schema and contains only input rows, and return its rows."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert set(rows) <= set(docs.collect())
    return rows


def random_text(
    seed: int, n_words: int, word_length_range: tuple[int, int] = (2, 9)
) -> str:
    """Generate `n_words` random words with lengths in `word_length_range` (inclusive)."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(*word_length_range)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
