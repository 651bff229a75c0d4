"""Small made-up documents with odd rows: NULLs, repeats, empty and long texts, clashing column names."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, key string, root string, `group` string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["th", "er", "on", "an", "re", "in"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None, str | None]]) -> DataFrame:
    """``(doc_id, text, source)`` rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, None, 7, "key", "root", "group") for i, t, s in texts], SCHEMA)


ODD = [(1, None, None), (2, "", "b"), (3, " \t\n", "b"), (None, "no id at all", "a"), (4, "x", None), (5, "é 😀 \x0b ｗｉｄｅ", "ä"),
       (6, "long " * 30_000, "a"), (7, "w" * 50_000, "a"), (8, "same row", "a"), (8, "same row", "a"), (8, "same id, other text", "a")]
