"""String expressions for name normalization and legacy charset conversion."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HIGH_BYTES = bytes(range(0x80, 0x100))

# Polish accented letters and their ASCII equivalents.
_ACCENTED = "ĄĆĘŁŃÓŚŹŻ"
_UNACCENTED = "ACELNOSZZ"


def decode_latin1(raw: Column) -> Column:
    """Decode bytes as Latin-1, which maps every byte to one character and so never fails."""
    return F.decode(raw, "ISO-8859-1")


def transcode(text: Column, charset: str) -> Column:
    """Reinterpret `decode_latin1` output in another single-byte charset.

    Undefined bytes become U+FFFD. Spark's `decode` does not support Central European charsets, so
    the upper half of the code page is mapped with `translate`.
    """
    upper_half = _HIGH_BYTES.decode(charset, errors="replace")
    return F.translate(text, _HIGH_BYTES.decode("latin-1"), upper_half)


def clean_name(raw: Column, surname_charset: str, given_name_charset: str) -> Column:
    """Decode a name's first two words, each in its own charset; replace apostrophes with spaces."""
    words = F.array_remove(F.split(decode_latin1(raw), " "), "")
    surname = transcode(F.get(words, 0), surname_charset)
    given_name = transcode(F.get(words, 1), given_name_charset)
    return F.replace(F.concat_ws(" ", surname, given_name), F.lit("'"), F.lit(" "))


def fold_name(name: Column) -> Column:
    """Normalize a name for comparison: uppercase it, strip Polish accents and collapse spaces."""
    normalized = F.translate(
        name,
        _ACCENTED + _ACCENTED.lower() + string.ascii_lowercase,
        _UNACCENTED + _UNACCENTED + string.ascii_uppercase,
    )
    return F.trim(F.regexp_replace(normalized, " +", " "))


def blank_to_null(text: Column) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", text)
