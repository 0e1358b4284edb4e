"""Column expressions for dirty text: white space, numbers and timestamps as the game writes them."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls \t \n \v \f \r, the separators
# \x1c-\x1f, NEL \x85, and every Unicode space separator, line and paragraph separator.
PY_WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Zs}\x{2028}\x{2029}]"

# An optional sign, then decimal digits of any script.
INTEGER_PATTERN = r"^[+-]?\p{Nd}+$"

# A decimal number as text: sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# A decimal number as Python's float() reads it, including exponent, inf and nan forms.
FLOAT_PATTERN = (
    r"^[+-]?((\p{Nd}+(\.\p{Nd}*)?|\.\p{Nd}+)([eE][+-]?\p{Nd}+)?|(?i:inf|infinity|nan))$"
)

# Timestamps the game's logger writes: date, T or one space, time with up to six fraction digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(col, rf"^{PY_WHITESPACE_CLASS}+|{PY_WHITESPACE_CLASS}+$", "")


@lru_cache(maxsize=1)
def _digit_tables() -> tuple:
    # Every Unicode decimal digit that is not ASCII, and its ASCII value, built from the
    # Unicode database rather than listed by hand.
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of every script by their ASCII digit."""
    src, dst = _digit_tables()
    return F.translate(col, src, dst)


def parse_integer(col: Column) -> Column:
    """The integer a text holds after stripping white space (any-script digits), else null."""
    stripped = py_strip(col)
    return F.when(stripped.rlike(INTEGER_PATTERN), ascii_digits(stripped).try_cast("bigint"))


def parse_decimal_text(col: Column) -> Column:
    """A double from text that reads as a decimal number (NaN and words are not numbers)."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def valid_timestamp(col: Column) -> Column:
    """The timestamp a logged text names, or null when it is not a real date and time."""
    text = col.cast("string")
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )
