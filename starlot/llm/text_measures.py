"""Text metrics used by the quality rules. Each maps a full, non-null text to a column expression of type long."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlot.llm.expressions import WORD, let, split_words

REPEAT_WINDOW = 8

MEASURES: dict[str, Callable[[Column], Column]] = {}


def _measure(count: Callable[[Column], Column]) -> Callable[[Column], Column]:
    MEASURES[count.__name__] = lambda text: count(text).cast("long")
    return count


@_measure
def n_words(text: Column) -> Column:
    return F.size(split_words(text))


@_measure
def word_chars(text: Column) -> Column:
    """Count non-whitespace code points."""
    return F.length(F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]+", ""))


@_measure
def n_symbols(text: Column) -> Column:
    """Count symbols typical of markup, menus and spam."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


@_measure
def n_capitals(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\p{Lu}"))


@_measure
def n_non_letters(text: Column) -> Column:
    """Count code points other than letters, combining marks and whitespace."""
    return F.regexp_count(text, F.lit(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"))


@_measure
def n_lines(text: Column) -> Column:
    """Count non-blank lines."""
    return F.size(_lines(text))


@_measure
def n_dup_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return let(_lines(text), _n_repeats)


@_measure
def n_echoes(text: Column) -> Column:
    """Count words that repeat the immediately preceding word."""
    return let(
        split_words(text),
        lambda words: F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    )


@_measure
def n_repeat_words(text: Column) -> Column:
    """Count words covered by any repeated n-gram of ``REPEAT_WINDOW`` words, including its first occurrence."""

    def count_repeated_words(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

        def get_ngram(start: Column) -> Column:
            return F.slice(words, start, REPEAT_WINDOW)

        # Hashes are only a fast path for the common case of no repeats. Actual repeats are found by comparing words.
        no_repeats = (
            let(
                F.transform(starts, lambda start: F.xxhash64(get_ngram(start))),
                _n_repeats,
            )
            == 0
        )
        ngrams = F.transform(
            starts,
            lambda start: F.struct(
                F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
            ),
        )
        n_covered = let(let(F.sort_array(ngrams), _starts_of_repeats), _words_covered)
        return (
            F.when(F.size(words) <= REPEAT_WINDOW, 0)
            .when(no_repeats, 0)
            .otherwise(n_covered)
        )

    return let(split_words(text), count_repeated_words)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _n_repeats(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _starts_of_repeats(ordered: Column) -> Column:
    def has_duplicate(ngram: Column, i: Column) -> Column:
        prev_words = F.get(ordered, i - 1)["words"]
        next_words = F.get(ordered, i + 1)["words"]
        return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

    return F.sort_array(F.filter(ordered, has_duplicate)["start"])


def _words_covered(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, without double-counting overlaps.

    The last window counts in full: its next start is null, which ``least`` ignores.
    """
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
