"""Strict validation and parsing of CSV lines against a declared schema.

Spark's CSV reader tolerates malformed quotes, pads short lines, accepts numbers such as ``+1`` and treats U+FFFF as a
line ending. Rejecting a record is safer than misparsing it, so the format is defined explicitly here: fields are
comma-separated, and a field enclosed in double quotes may contain commas and doubled quotes. Values are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starlot.schemas import BIGINT, INT, TEXT

GOOD = "good"
EMPTY = "empty"
BAD_QUOTE = "bad_quote"
BAD_WIDTH = "bad_width"
BAD_NUMBER = "bad_number"
LINE_STATUSES = (EMPTY, BAD_QUOTE, BAD_WIDTH, BAD_NUMBER, GOOD)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# These patterns never backtrack, so matching takes linear time and long fields cannot overflow the stack.
_PLAIN_TEXT = r'(?>[^",]*)'
_QUOTED_TEXT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_FIELD_TEXT_AND_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?,'

_MAX_VALUES = {INT: 2**31 - 1, BIGINT: 2**63 - 1}


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF ending. Slicing bytes avoids decoding the line."""
    stripped = (
        line.cast("binary").substr(F.lit(1), F.octet_length(line) - 1).cast("string")
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def is_header(line: Column, schema: StructType) -> Column:
    """Check whether the line lists exactly the schema's column names, allowing a leading byte order mark."""
    header = ",".join(schema.names)
    return line.isin(header, BYTE_ORDER_MARK + header)


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, removing their enclosing quotes."""
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_TEXT_AND_COMMA), 1
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ","))


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast a valid line's ``split_fields`` output to one typed column per schema field. Empty fields become null."""

    def cast_field(text: Column, data_type: DataType) -> Column:
        if data_type == TEXT:
            return F.when(text != "", F.replace(text, F.lit('""'), F.lit('"')))
        return text.try_cast(data_type)

    return [
        cast_field(F.get(fields, i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]


def is_valid_line(line: Column, schema: StructType) -> Column:
    """Check whether a line's fields match the schema exactly, allowing a trailing carriage return."""
    return _matches_fully(
        line, ",".join(_field_pattern(field.dataType) for field in schema)
    )


def classify_line(line: Column, schema: StructType) -> Column:
    """Return the first of ``LINE_STATUSES`` that applies to a data line. Only invalid lines need a second regex."""
    return (
        F.when(line.isin("", "\r"), EMPTY)
        .when(is_valid_line(line, schema), GOOD)
        .when(~_matches_fully(line, f"{_FIELD}(?:,{_FIELD})*+"), BAD_QUOTE)
        .when(~_matches_fully(line, ",".join([_FIELD] * len(schema))), BAD_WIDTH)
        .otherwise(BAD_NUMBER)
    )


def _matches_fully(line: Column, pattern: str) -> Column:
    return line.rlike(rf"\A{pattern}\r?\z")


def _field_pattern(data_type: DataType) -> str:
    """Build the regex for a field. It includes numeric range checks so lines can be validated before splitting."""
    if data_type == TEXT:
        return _FIELD
    max_value = _MAX_VALUES[data_type]
    number_pattern = f"(?:{_bounded_integer_pattern(max_value)}|-{_bounded_integer_pattern(max_value + 1)})?"
    return f'(?>"{number_pattern}"|{number_pattern})'


def _bounded_integer_pattern(max_value: int) -> str:
    """Build a regex for integers from 0 to ``max_value``.

    Ignoring leading zeros, a match is shorter than the limit, is lower at the first differing digit, or equals it.
    """
    limit = str(max_value)
    shorter_pattern = f"[0-9]{{0,{len(limit) - 1}}}+"
    lower_patterns = [
        f"{limit[:i]}[0-{int(digit) - 1}][0-9]{{{len(limit) - i - 1}}}"
        for i, digit in enumerate(limit)
        if digit != "0"
    ]
    return f"(?=[0-9])0*+(?:{'|'.join([shorter_pattern, *lower_patterns, limit])})(?![0-9])"
