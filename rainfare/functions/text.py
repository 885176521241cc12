"""Strict parsers for raw text fields. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters from 0x00 through 0x20 (space) count as padding.
_PADDING = "".join(chr(code) for code in range(0x21))
_DECIMAL = r"\A[\x00-\x20]*+[+-]?(?:\d++\.?\d*+|\.\d++)[\x00-\x20]*+\z"
_INTEGER = r"\A[\x00-\x20]*+[+-]?\d++[\x00-\x20]*+\z"
_COUNT = r"\A\d{1,18}\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_WORD = r"[^ \t\n\r\f]+"


def trim(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    # btrim scans the whole string, so check the first and last bytes before calling it.
    is_trimmed = (text >= "!") & (
        F.substring(text.cast("binary"), -1, 1) >= F.lit(b"!")
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(_PADDING)))


def parse_decimal(text: Column) -> Column:
    """Parse an optionally signed plain decimal as a double. Accepts ``.70`` but not ``1e3``."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 digits, with no sign or padding, as a 64-bit integer."""
    return F.when(text.rlike(_COUNT), text.try_cast("long"))


def parse_timestamp(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``. Invalid dates never roll over."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def words(text: Column | str) -> Column:
    """Split text into words on spaces, tabs, line feeds, carriage returns and form feeds."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def to_hex(data: Column | str) -> Column:
    """Encode bytes as a lowercase hex string."""
    return F.lower(F.hex(data))
