"""Small made-up tables for the tests of this folder."""

from __future__ import annotations

import random
import tempfile

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def words(seed: int, n: int, vocabulary: int = 400) -> str:
    """``n`` invented words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un", "ves"]) for _ in range(2)) + str(rng.randrange(vocabulary)) for _ in range(n))


def folder(spark, **tables) -> str:
    """A new folder that holds the given tables as Parquet; missing columns are null."""
    base = tempfile.mkdtemp(prefix="run-")
    for name, rows in tables.items():
        width = SCHEMAS[name].count(",") + 1
        full = [tuple(row) + (None,) * (width - len(row)) for row in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


# texts that have broken text code before: nothing, blanks, one word, no letter, no space, wide characters
ODD_TEXTS = [None, "", " \n\t ", "word", "12 34 !!", "x" * 50_000, "É\u00a0é \u3042\u3044 \U0001f600", "a " * 3_000]
