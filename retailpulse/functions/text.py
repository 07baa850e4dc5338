"""Text cleansing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that a SQL ``trim`` removes from both ends: the Unicode whitespace set of
# ``Character.isWhitespace`` (no-break spaces are not whitespace there).
TRIM_CHARACTERS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)
_TRIM_PATTERN = f"^[{TRIM_CHARACTERS}]+|[{TRIM_CHARACTERS}]+$"

# Characters that Python's ``str.strip`` removes, used for spreadsheet headers.
STRIP_CHARACTERS = r"\s\p{Z}\x{1C}-\x{1F}\x{85}"
_STRIP_PATTERN = f"^[{STRIP_CHARACTERS}]+|[{STRIP_CHARACTERS}]+$"

UNDEFINED = "Undefined"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c) -> Column:
    """Remove leading and trailing whitespace (tabs and line breaks too, not just spaces)."""
    return F.regexp_replace(_col(c), _TRIM_PATTERN, "")


def blank_to_null(c) -> Column:
    """Empty text becomes NULL, as when rows travel through a CSV file."""
    c = _col(c)
    return F.when(c != "", c)


def clean_pincode(c, fold_case: bool) -> Column:
    """Postal code, or 'Undefined' when it is missing or masked.

    NULL, empty text, the text 'null', or anything containing '*' or 'XXX' is 'Undefined'.
    With ``fold_case`` the 'XXX' test ignores case (delivery codes); without it the test is
    exact (seller and pick-up codes).
    """
    c = _col(c)
    masked = (F.upper(c) if fold_case else c).contains("XXX")
    undefined = c.isNull() | (c == "") | (c == "null") | c.contains("*") | masked
    return F.when(undefined, F.lit(UNDEFINED)).otherwise(c)


def clean_seller_name(c) -> Column:
    """Store name, trimmed and lower-cased."""
    return F.lower(trim_whitespace(c))


def normalize_header(c) -> Column:
    """Spreadsheet header as a column name.

    Strips surrounding whitespace, lower-cases, deletes spaces and turns every character
    other than an ASCII letter, digit or underscore into '_'.
    """
    stripped = F.regexp_replace(_col(c), _STRIP_PATTERN, "")
    return F.regexp_replace(F.replace(F.lower(stripped), F.lit(" "), F.lit("")), "[^a-zA-Z0-9_]", "_")


def normalize_header_text(name: str) -> str:
    """The same rule as :func:`normalize_header`, for a header already on the driver."""
    import re

    return re.sub(r"[^a-zA-Z0-9_]", "_", name.strip().lower().replace(" ", ""))
