"""Strict reading of landed JSON texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space removed around a text: ASCII blanks and the Unicode separators
# (the characters Python's str.strip removes).
OUTER_SPACE = ("\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200b))
               + "\u2028\u2029\u202f\u205f\u3000")


def trimmed(text: Column) -> Column:
    # Looking for outer space goes through the whole text, so one that plainly has none is left as it is.
    return F.when(text.startswith("{") & text.endswith("}"), text).otherwise(F.btrim(text, F.lit(OUTER_SPACE)))


def _part(doc: Column, at: str, kind: str) -> Column:
    return F.call_function("try_variant_get", doc, F.lit(at), F.lit(kind))


def _listed(text: Column) -> tuple[Column, Column]:
    """(list, hash): a trimmed text parsed as the first item of a list, with the text's own hash behind it."""
    hashed = F.xxhash64(text)
    return F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(","), hashed.cast("string"), F.lit("]"))), hashed


def is_json(text: Column) -> Column:
    """Whether a trimmed text is exactly one JSON value."""
    doc, hashed = _listed(text)
    return F.coalesce(_part(doc, "$[1]", "long") == hashed, F.lit(False))


def with_json(df: DataFrame, text: Column, out: str, kind: str = "variant") -> DataFrame:
    """Add the one JSON value that a trimmed text holds, as a variant or another ``kind``; NULL for anything else.

    The parser stops at the end of the first value and ignores what follows.  So the text is put into a
    list with its own hash behind it: only if the text is a single whole value does the hash come
    second, and no text can close the list and name its hash itself.  An object that repeats
    a key keeps the last value, as ordinary JSON readers do.  Each text is parsed once.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc, hashed = _listed(text)
    whole = _part(F.col(out), "$[1]", "long") == hashed
    return df.withColumn(out, doc).withColumn(out, F.when(whole, _part(F.col(out), "$[0]", kind)))
