"""Small documents made up for the tests, with the odd rows that real tables have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, token string, probability string"


def sentence(seed: int, words: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(words))


def documents(spark, texts: list[str | None]):
    """Rows with the given texts, some NULL columns and columns that clash with result names."""
    rows = [(i, t, [None, "en", "xx"][i % 3], None if i % 5 == 0 else f"s{i % 2}", "t", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", "   \n\t", "a", "Ünïcode ß \U0001f600 !", "same words here " * 3, "same words here " * 3, sentence(1, 5_000)]
