"""Brute-force reference CSV parser that finds entries by trying each range of consecutive lines."""

import re
from collections.abc import Iterator

_FIELD = r'(?:"(?:[^"]|"")*"|[^,"\r\n]*)'
_RECORD = re.compile(f"{_FIELD}(?:,{_FIELD})*")


def parse_entries(text: str) -> Iterator[tuple[int, int, str, bool]]:
    """Yield each entry's starting line number, line count, text and whether it is well-formed."""
    lines, start = text.removesuffix("\n").split("\n") if text else [], 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]).removesuffix("\r")
            for end in range(start + 1, len(lines) + 1)
        )
        record = next(filter(_RECORD.fullmatch, candidates), None)
        entry = lines[start].removesuffix("\r") if record is None else record
        yield start + 1, entry.count("\n") + 1, entry, record is not None
        start += entry.count("\n") + 1
