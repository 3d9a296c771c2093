"""Small document tables that tests build, with the odd rows any table may have."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, fp string, id long"


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Rows of (doc_id, text[, lang[, source]]); the other columns have names that operators use inside."""
    full = [(r[0], r[1], *(r[2:4] + ("en", "a")[len(r) - 2:])[:2], len(r[1] or ""), 1.5, "x", 7) for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)


def prose(seed: int, words: int) -> str:
    """Made-up words for tests."""
    pick = random.Random(seed)
    parts = ["ba", "no", "ti", "ru", "me", "sol", "kan", "vi", "da", "pe"]
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(words))


ODD = [(None, None), (None, "no id"), (1, None), (2, ""), (3, " \t\n "), (4, "é ü 漢字 \U0001F600"), (5, "a"), (5, "a"),
       (5, "b"), (6, prose(1, 30_000)), (7, "x" * 200_000), (8, "\n\n\n")]
