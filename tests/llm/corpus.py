"""Small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from heartwood.operators.tables import literal_table

EDGE_CASE_TEXTS = "ka lo mi ren tu sha bel or in é ßa ñu".split()
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded\u00a0by\x1fspaces\u2028that\x85are not  \n",
    "ÀÉ İstanbul ΟΔΟΣ 🌿 中文 e\u0301 \x00",
    "again " * 60,
    "a line\n\na line\na line \n \n \n#*$%&|<> a line\r\na line",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with a few frequent words, many rare ones, capital letters, punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(EDGE_CASE_TEXTS, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(n_words)
    )
    formatted_words = (
        rng.choices([f"{w} ", f"{w.title()} ", f"{w}, ", f"{w}.\n"], [20, 2, 1, 1])[0]
        for w in words
    )
    return "".join(formatted_words).strip()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs or a mapping of ``doc_id`` to ``text``."""
    return literal_table(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with internal column names, have a dot in their name or have a map type."""
    extra_columns = dict.fromkeys(
        ("a.b", "_fields", "shard", "count", *names), lit("extra")
    )
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})
