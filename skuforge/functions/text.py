"""Column expressions for cleaning catalogue text. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Unicode classes as white space, plus the information separators U+001C to
# U+001F: the set a Python-style strip removes.
WHITESPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# The same set as a Java regular-expression character class body.
WS_CLASS = r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# The same set for RE2 (DuckDB) patterns.
WS_CLASS_RE2 = r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of every Unicode kind; inner text is kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def null_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """Null when the whole cell is exactly one of ``tokens`` (case and spaces count)."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def delimiter_pattern(delimiter: str) -> str:
    """Pattern for ``delimiter`` together with the white space around it."""
    return f"[{WS_CLASS}]*\\Q{delimiter}\\E[{WS_CLASS}]*"


def normalize_delimiter(c: Column | str, delimiter: str) -> Column:
    """Strip the cell, replace ``delimiter`` and its surrounding white space by ' | ',
    and turn the text ``nan`` into null. No second strip follows."""
    cell = strip_ws(c)
    # A pattern that starts with white space is tried at every letter, which is slow in long texts.
    pieces = F.array_join(split_stripped(cell, f"\\Q{delimiter}\\E"), " | ")
    return F.nullif(F.when(F.contains(_col(c), F.lit(delimiter)), pieces).otherwise(cell), F.lit("nan"))


def split_stripped(c: Column | str, pattern: str) -> Column:
    """Split at every match of ``pattern`` and strip each piece; empty pieces are kept."""
    return F.transform(F.split(_col(c), pattern, -1), lambda p: strip_ws(p))


def split_pipe_stripped(c: Column | str) -> Column:
    """Split a normalised cell at each '|' with its surrounding white space, pieces stripped."""
    return split_stripped(c, delimiter_pattern("|"))


def is_link_value(c: Column | str) -> Column:
    """True for a stripped text that linking accepts: not empty, and not nan or none in any case."""
    c = _col(c)
    return c.isNotNull() & ~F.lower(c).isin("", "nan", "none")


def has_spaced_pipe(c: Column | str) -> Column:
    """True when the text holds a white-space character, then '|', then a white-space character."""
    return _col(c).rlike(f"[{WS_CLASS}]\\|[{WS_CLASS}]")


def sanitize_identifier(c: Column | str, max_length: int = 63) -> Column:
    """Safe lower-case column name from a raw header text.

    Strip, lower-case, replace each character that is not a letter, digit or underscore by '_'
    (one for one), put ``col_`` before a leading digit, then keep the first ``max_length``
    characters.
    """
    base = F.regexp_replace(F.lower(strip_ws(c)), r"[^\p{L}\p{Nd}_]", "_")
    prefixed = F.when(base.rlike(r"(?U)^\d"), F.concat(F.lit("col_"), base)).otherwise(base)
    return F.substring(prefixed, 1, max_length)
