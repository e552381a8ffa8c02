"""Text column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def excerpt(text: Column, max_chars: int) -> Column:
    """Return up to ``max_chars`` characters at an offset derived from the text's hash, to bound a training sample."""
    n_offsets = F.greatest(F.length(text) - max_chars, F.lit(0)) + 1
    return F.substring(
        text, F.pmod(F.xxhash64(text), n_offsets).cast("int") + 1, max_chars
    )


def split_words(text: Column) -> Column:
    """Return every ``WORD`` in the text. Splitting on a single character is twice as fast as matching the regex."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside an array function it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing the optimizer from inlining their expressions into downstream filters."""
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values))) if columns else rows


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in O(log n) passes."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def stride_exponents(values: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    return let(
        numbers, lambda values: F.aggregate(stride_exponents(values), values, scan_step)
    )
