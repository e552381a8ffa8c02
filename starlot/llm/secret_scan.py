"""Credential detection using regex patterns and token randomness scores. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm.documents import select_id_and_text
from starlot.llm.expressions import (
    let,
    prefix_sums,
    text_or_empty,
    with_computed_columns,
)
from starlot.llm.markov import TOKEN_CHARACTER, RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# A value assigned to a sensitive key name. Short values are filtered out after matching so they still consume input.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_KEY = "[0-9a-f]{32,}"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_token_length: int = 16,
    min_score: float = 0.5,
    whole_assignments: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points.

    - ``assign``: a value of eight or more characters following a key name such as ``password`` and ``=`` or ``:``.
      With ``whole_assignments``, the span starts at the key name.
    - ``access``: a cloud access key id.
    - ``hex``: 32 or more lowercase hexadecimal digits.
    - ``random``: any other token of ``min_token_length`` or more characters that scores at least ``min_score``.

    Spans of the same kind never overlap, but spans of different kinds may. They are sorted by start, with ties broken
    in the order above. Texts are scanned in full, and null or empty texts have no spans. Rows are scanned
    independently, regardless of ids or duplicates. Empty input produces empty output. Other columns are ignored, and
    no shuffle is required.
    """
    text = F.col("text")

    def get_value_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, ASSIGNMENT, 2))
        return F.when(length >= MIN_VALUE_LENGTH, length)

    def get_assignment_length(match: Column) -> Column:
        return F.when(get_value_length(match).isNotNull(), F.length(match))

    def expand_spans(spans: Column) -> Column:
        if not whole_assignments:
            return spans
        expanded = F.array(
            _find_spans(text, ASSIGNMENT, get_assignment_length), spans[1], spans[2]
        )
        return F.when(F.size(spans[0]) > 0, expanded).otherwise(spans)

    def get_random_token_length(match: Column) -> Column:
        return F.when(
            model.score(F.rtrim(match, F.lit("="))) >= min_score, F.length(match)
        )

    pattern_spans = F.array(
        _find_spans(text, ASSIGNMENT, get_value_length),
        _find_spans(text, ACCESS_KEY),
        _find_spans(text, HEX_KEY),
    )
    random_spans = _find_spans(
        text,
        f"{TOKEN_CHARACTER}{{{min_token_length},}}={{0,2}}",
        get_random_token_length,
    )
    spans_by_kind = let(
        pattern_spans,
        lambda spans: F.concat(
            expand_spans(spans), F.array(F.array_except(random_spans, F.flatten(spans)))
        ),
    )
    texts = select_id_and_text(docs).withColumn("text", text_or_empty())
    return with_computed_columns(texts, spans=_sort_spans(spans_by_kind)).select(
        "doc_id", "spans"
    )


def redact_secrets(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace the ``spans`` returned by ``find_secrets`` with ``mask``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = F.when(span["start"] < acc["end"], acc["text"]).otherwise(
            F.concat(acc["text"], gap, F.lit(mask))
        )
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_tail(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    return F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
        append_tail,
    )


def _find_spans(
    text: Column, pattern: str, length_func: Callable[[Column], Column] = F.length
) -> Column:
    """Return the span of the secret at the end of each match, packed as ``start << 32 | end``.

    ``length_func`` returns the secret's length, or null to drop the match. Spark does not expose match offsets, so
    they are derived from the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, lengths: Column) -> Column:
        deltas = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        ends = prefix_sums(deltas)
        spans = F.zip_with(
            ends,
            lengths,
            lambda end, length: F.shiftleft((end - length).cast("long"), 32) + end,
        )
        return F.when(F.exists(lengths, F.isnotnull), F.array_compact(spans)).otherwise(
            F.array()
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, length_func),
            lambda lengths: build_spans(matches, lengths),
        ),
    )


def _sort_spans(spans_by_kind: Column) -> Column:
    def unpack_spans(spans: Column, kind_idx: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                F.shiftright(span, 32).cast("int").alias("start"),
                kind_idx.alias("kind"),
                (span % (1 << 32)).cast("int").alias("end"),
            ),
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(
        F.sort_array(F.flatten(F.transform(spans_by_kind, unpack_spans))),
        resolve_kind_name,
    )
