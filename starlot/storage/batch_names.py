"""Range encoding for batch names. A stream numbers its batches consecutively, so they compress to a single range."""

from __future__ import annotations

import re

_NUMBERED_NAME_PATTERN = re.compile(r"(.*-)(0|[1-9][0-9]*)")


def compress_ranges(names: list[str]) -> list[str | list]:
    """Compress consecutively numbered names into ``[prefix, first, last]`` ranges, preserving order."""
    compressed: list[str | list] = []
    for name in names:
        if not (match := _NUMBERED_NAME_PATTERN.fullmatch(name)):
            compressed.append(name)
            continue
        prefix, number = match[1], int(match[2])
        last_entry = compressed[-1] if compressed else None
        if isinstance(last_entry, list) and (last_entry[0], last_entry[2] + 1) == (
            prefix,
            number,
        ):
            last_entry[2] = number
        else:
            compressed.append([prefix, number, number])
    return compressed


def expand_ranges(compressed: list[str | list]) -> list[str]:
    """Expand the output of ``compress_ranges`` back into batch names. Plain names pass through unchanged."""
    names = []
    for entry in compressed:
        if isinstance(entry, str):
            names.append(entry)
        else:
            prefix, first, last = entry
            names += (f"{prefix}{number}" for number in range(first, last + 1))
    return names
