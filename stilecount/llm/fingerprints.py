"""Fingerprints of texts from closed syncmers.

A text is a row of symbols: its words, and single characters in scripts that put
no spaces between words. Of all runs of three symbols, those are anchors whose
smallest symbol hash lies at an edge of the run. That depends on the run alone, so an edit elsewhere never
moves an anchor. Each anchor is stored with its distance to the next one, which
makes a match positional without fixing it to a place in the text. The
fingerprint holds the smallest 64 of these codes; the likeness of two
fingerprints estimates the share of anchors that the texts have in common.
Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODES = 64
# Characters that are symbols by themselves: Thai, Lao, Tibetan, Burmese, Khmer, and everything from the CJK radicals on.
_SINGLE = r"\x{0E00}-\x{0FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{10FFFF}"
# All other characters but white space; the commonest come first, because a match tries the ranges in order.
_JOINED = r"\x{21}-\x{0DFF}\x{10A0}-\x{177F}\x{1800}-\x{2E7F}\x{00}-\x{08}\x{0E}-\x{1F}"
# Longer words are cut, so that one without an end gives more than one symbol.
SYMBOLS = rf"[{_JOINED}]{{1,16}}|[{_SINGLE}]"


def with_codes(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the sorted codes of ``text``: none for null or blank texts, one for a text of one or two symbols."""
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SYMBOLS), F.lit(0))
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    placed = hashed.withColumn("_at", F.expr(
        "filter(if(size(_words) > 2, sequence(0, size(_words) - 3), cast(array() as array<int>)),"
        " i -> least(_words[i], _words[i + 2]) <= _words[i + 1])"
    ))
    coded = placed.withColumn(out, F.expr(
        f"slice(sort_array(array_distinct(if(size(_at) = 0, if(size(_words) = 0, array(), array(xxhash64(_words) & 4294967295L)),"
        f" transform(_at, (i, k) -> xxhash64(_words[i], _words[i + 1], _words[i + 2], get(_at, k + 1) - i) & 4294967295L)))), 1, {CODES})"
    ))
    return coded.drop("_words", "_at")


def as_text(codes: str) -> Column:
    """The fingerprint as text, eight hexadecimal digits for each code."""
    return F.array_join(F.transform(codes, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common anchors, 0 to 1, from the smallest codes of both; two empty fingerprints are alike."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, CODES)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(common / F.greatest(F.size(both), F.lit(1)))
