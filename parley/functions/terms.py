"""Forbidden-term matching: case-sensitive literal substring tests.

A term list is configuration, a few dozen lines in practice. It is loaded once and
written into the plan as one array literal, so matching is a test of the text on the JVM
with no shuffle and no join, in the same form for a list of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def collect_terms(terms: DataFrame, column: str = "term") -> list[str]:
    """Bring a term table to the driver, in one job. Row order is kept and duplicates stay."""
    return [row[0] for row in terms.select(column).collect()]


def _distinct(terms: list[str]) -> list[str]:
    return list(dict.fromkeys(t for t in terms if t is not None))


def contains_any(text, terms: list[str]) -> Column:
    """True when ``text`` contains at least one term; null text gives false.

    An empty term matches every non-null text; an empty list matches nothing.
    The text is bound once as a lambda variable and every term tests that
    variable. When the text is itself an expression (a field split out of a
    raw line, a key parsed from JSON) and the optimizer pushes a filter on the
    hit down into the scan, the expression is therefore still evaluated once
    per row, not once per term.
    """
    col = F.col(text) if isinstance(text, str) else text
    uniq = _distinct(terms)
    if not uniq:
        return F.lit(False)
    listed = F.array(*[F.lit(x) for x in uniq])
    return F.coalesce(F.exists(F.array(col), lambda t: F.exists(listed, lambda x: F.contains(t, x))), F.lit(False))


def matching_terms(text, terms: list[str]) -> Column:
    """Distinct terms found in ``text``, sorted by code point; empty for null text."""
    col = F.col(text) if isinstance(text, str) else text
    uniq = sorted(_distinct(terms))
    if not uniq:
        return F.array().cast("array<string>")
    arr = F.array(*[F.lit(t) for t in uniq])
    found = F.filter(arr, lambda t: F.coalesce(F.contains(col, t), F.lit(False)))
    return F.coalesce(found, F.array().cast("array<string>"))


def terms_frame(spark, terms: list[str]) -> DataFrame:
    """The distinct terms as a one-column DataFrame (for reports per term)."""
    return spark.createDataFrame([(t,) for t in _distinct(terms)], "term string")
