"""Helpers for cleaning manually entered text. *Blank* means null, empty or only spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    trim,
    upper,
    when,
)

from fareledger.functions.columns import ColumnOrName, col

DOCUMENT_NUMBER_WIDTH = 8


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is blank; never null."""
    return or_empty(trim(text)) == ""


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace blank text with null, leaving other values untrimmed."""
    return when(trim(text) != "", col(text))


def default_if_blank(text: ColumnOrName, default: ColumnOrName) -> Column:
    """Replace blank text with the default, even if the default is also blank."""
    return coalesce(null_if_blank(text), default)


def first_non_blank(*texts: ColumnOrName) -> Column:
    """Return the first non-blank value, or null if all are blank."""
    return coalesce(*[null_if_blank(text) for text in texts])


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a code to match the master data format."""
    return upper(trim(text))


def clean_name(name: ColumnOrName) -> Column:
    """Remove tabs and surrounding spaces from a person's name."""
    return trim(replace(name, lit("\t"), lit("")))


def split_trimmed(text: ColumnOrName, separator: str) -> Column:
    """Split text on a single-character separator into trimmed, non-empty elements."""
    edge_char = f"[^ \\{separator}]"
    inner_char = f"[^\\{separator}]"
    return regexp_extract_all(text, lit(f"{edge_char}(?:{inner_char}*{edge_char})?"), 0)


def zero_pad(number: ColumnOrName) -> Column:
    """Left-pad a document number with zeros to eight characters, without truncating longer ones."""
    digits = col(number).cast("string")
    return lpad(digits, greatest(length(digits), lit(DOCUMENT_NUMBER_WIDTH)), "0")
