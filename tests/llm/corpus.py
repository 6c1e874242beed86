"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "two words",
    " two\nwords ",
    "ÉTÉ été no\u00a0break\u2003space\x1cseparator",
    "ΟΔΟΣ İstanbul ǅ ﬁ e\u0301 \u0301 Å 😀👍🏽 日本語のテキスト ١٢٣ ½",
    "it's we'll I'M   spaced  out \n\n next\t\ttabs  \u00a0 x \u3000 y \x85 z ",
    "<|endoftext|>a <|endoftext|> b<|startoftext|> <|ENDOFTEXT|> <|endof",
    "\x00nul \x7f !!!... ?! 12345 3.14",
    "a" * 700,
    "ab " * 300,
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row original chunk block unit origin size copies count pos col kind value number failures "
    "n_words kept ids rule host score twin shared component_id later doc _salt"
).split()


def random_text(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    """Generate a text of ``n_words`` random words, each with two to four syllables."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()

    def make_word(word_id: int) -> str:
        return "".join(syllables[word_id // 14**i % 14] for i in range(2 + word_id % 3))

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(2)).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, matching the library's definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``SCHEMA``; an omitted source defaults to ``web``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(padded_rows, SCHEMA).coalesce(3)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return make_docs_df(spark, enumerate(texts))


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each name in ``COLLIDING_COLUMN_NAMES``, with that name as its value."""
    return docs.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, which must be unique.

    Values are scalars for a single column and tuples otherwise.
    """
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
