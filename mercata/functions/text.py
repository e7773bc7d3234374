"""Text normalisation as Column expressions (all JVM-side, no Python per row).

The cleaning rule: delete every character that is neither an ASCII letter nor white space,
lower-case the rest, and split on runs of white space. White space means the Unicode
White_Space characters, so a no-break space separates words instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points, as a regex character-class body (Java and RE2 syntax).
WHITE_SPACE = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Spark's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")).
def english_stop_words() -> list[str]:
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def clean_text(col) -> Column:
    """Keep ASCII letters and white space, lower-cased (``don't`` becomes ``dont``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, f"[^A-Za-z{WHITE_SPACE}]", ""))


def tokenize(col) -> Column:
    """Split on runs of white space; empty strings dropped, order and repeats kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, f"[{WHITE_SPACE}]+"), lambda t: t != "")


def remove_stop_words(tokens, words: list[str] | None = None) -> Column:
    """Drop stop words, keeping order and repeats (unlike ``array_except``)."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    stop = words if words is not None else english_stop_words()
    return F.filter(t, lambda w: ~w.isin(stop))


def min_length(tokens, n: int = 2) -> Column:
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(t, lambda w: F.length(w) >= n)
