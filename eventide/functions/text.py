"""Word splitting as the text jobs define it.

Texts are cut into lines at ``\\n``; trailing spaces (U+0020 only) are removed
from each line, which is then split on every single space.  Every token counts,
including empty ones from doubled or leading spaces, so an empty line gives one
empty word.  Nothing is case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_of(text: Column) -> Column:
    """Array of the words of a text (NULL text gives NULL).

    Trailing spaces are removed before every line break and at the end; then
    one split on either separator yields the same tokens as splitting into
    lines and each line into words.
    """
    trimmed = F.regexp_replace(text, r" +(\n|\z)", "$1")
    return F.split(trimmed, "[ \n]", -1)


def word_counts(docs: DataFrame, text: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each distinct word (optionally per ``by`` columns)."""
    words = docs.where(F.col(text).isNotNull()).select(*by, F.explode(words_of(F.col(text))).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))
