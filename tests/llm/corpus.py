"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from labelmend.core.frames import create_small_df

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *"document rank offset spans hash size row salt score item_ids shard".split(),
    "a.b",
]

_SYLLABLES = "ka lo mi ne su ta ré zü ban cor dil fen gup hox".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = Random(str(seed))
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty and very long texts, duplicate rows and IDs, and boundary IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (None, None),
        (None, generate_text("no id", 90)),
        (903, generate_text("twice", 90)),
        (903, generate_text("twice", 90)),
        (904, generate_text("one id", 30)),
        (904, generate_text("two texts", 30)),
        (905, generate_text("long", 40_000)),
        (-(2**63), "Ünï ΟΔΟΣ İx 漢字 😀 a\x00b"),
        (2**63 - 1, "One"),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame plus ``CONFLICTING_COLUMNS``, each filled with its own name."""
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema = f"doc_id long, text string, {extra_fields}"
    return create_small_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    )


def collect_multiset(rows: DataFrame | Sequence[Sequence], *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    collected_rows = (
        rows.select(*columns).collect() if isinstance(rows, DataFrame) else rows
    )
    return Counter(map(tuple, collected_rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
