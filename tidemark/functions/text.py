"""Text column expressions: strict number parsing, tokens, terms and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only; anything else (spaces,
# letters, decimal points, a lone sign, a line break at the end) is not a whole number.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# A decimal number: optional surrounding white space, optional sign, digits,
# optional fraction of a point and digits.
DECIMAL_NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"

# Token separators of the word count: space, tab, line feed, carriage return
# and form feed.  A no-break space is not among them.
TOKEN_SEPARATORS = "[ \t\n\r\f]+"

# A title term: a maximal run of ASCII lower-case letters and digits.
TERM = "[a-z0-9]+"


def strict_long(text: Column) -> Column:
    """Whole-number text as BIGINT; null unless it is sign and digits within 64 bits."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """Whole-number text as INT; null unless it is sign and digits within 32 bits."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def decimal_value(text: Column) -> Column:
    """Decimal-number text as DOUBLE; null unless it is a plain decimal number."""
    return F.when(text.rlike(DECIMAL_NUMBER), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"))


def tokens(text: Column) -> Column:
    """Array of the non-empty runs between separator characters."""
    return F.filter(F.split(text, TOKEN_SEPARATORS, -1), lambda t: t != "")


def title_terms(title: Column) -> Column:
    """Array of terms of a title: lower-cased, cut at every character outside a-z and 0-9."""
    return F.regexp_extract_all(F.lower(title), F.lit(TERM), 0)


def percent_decoded(text: Column) -> Column:
    """Text with its percent escapes decoded, or as it is if an escape is broken or the bytes are no UTF-8.

    A plus sign stays.  The decoder puts U+FFFD where bytes are invalid, so the
    decoded text is good if it has as many of them as were written.
    """
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    written = F.regexp_count(text, F.lit("�|%(?i:EF%BF%BD)"))
    good = ~text.rlike("%(?![0-9A-Fa-f]{2})") & (F.regexp_count(decoded, F.lit("�")) == written)
    return F.when(good, decoded).otherwise(text)


def normalize_title(title: Column) -> Column:
    """Lower-case, with every code point other than a-z and 0-9 replaced by one underscore."""
    return F.regexp_replace(F.lower(title), "[^a-z0-9]", "_")
