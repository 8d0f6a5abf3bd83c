"""Parsing of landed text fields: numerals, ISO dates, titles, language codes, genre ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Plain integers, the common case, parse without the exact-decimal step.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}\z"
# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integral_numeral(c: Column | str) -> Column:
    """The bigint value of a decimal numeral whose value is integral, else null.

    '12.0' and '1e3' parse; '12.5', '', 'n/a', 'NaN' and null give null. Whether a
    value is integral follows from its digits and exponent, so no digit is rounded away.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^[+-]?([0-9]*)", 1)
    fraction = F.regexp_extract(c, r"\.([0-9]*?)0*(?:[eE]|\z)", 1)
    exponent = F.coalesce(F.regexp_extract(c, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("double"), F.lit(0.0))
    # The value is ``digits`` followed by ``zeros`` zeros; a negative count leaves a fraction.
    digits = F.regexp_replace(F.concat(whole, fraction), r"^0+|0+\z", "")
    dropped = F.when(fraction == "", F.length(whole) - F.length(F.regexp_replace(whole, r"0+\z", ""))).otherwise(0)
    zeros = exponent - F.length(fraction) + dropped
    padding = F.expr("repeat('0', 20)")
    sign = F.when(c.startswith("-"), "-").otherwise("")
    text = F.concat(sign, digits, F.substring(padding, F.lit(1), F.least(zeros, F.lit(20)).cast("int")))
    exact = F.when(digits == "", F.lit(0).cast("bigint")).when(zeros >= 0, text.try_cast("bigint"))
    return F.when(F.regexp_like(c, F.lit(PLAIN_INTEGER_PATTERN)), c.try_cast("bigint")).when(
        F.regexp_like(c, F.lit(NUMERAL_PATTERN)), exact
    )


def numeral_double(c: Column | str) -> Column:
    """The double value of a decimal numeral, else null (so 'NaN' and 'inf' give null)."""
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(NUMERAL_PATTERN)), c.try_cast("double"))


def iso_date(c: Column | str) -> Column:
    """A date when the text is exactly yyyy-MM-dd and a real calendar day, else null."""
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(ISO_DATE_PATTERN)), c.try_cast("date"))


def title_fallback(title: Column | str, original_title: Column | str) -> Column:
    """The title, or the original title when the title is null or empty.

    A title of spaces is kept; an empty fallback stays empty.
    """
    return F.coalesce(F.nullif(_col(title), F.lit("")), _col(original_title))


def loader_title(title: Column | str, original_title: Column | str) -> Column:
    """The direct loader's title: title, else original title, each when non-empty, else ''."""
    return F.coalesce(
        F.nullif(_col(title), F.lit("")), F.nullif(_col(original_title), F.lit("")), F.lit("")
    )


def language_code(c: Column | str) -> Column:
    """The first two characters (code points) of the language; null when that is empty."""
    return F.nullif(F.substring(_col(c), 1, 2), F.lit(""))


def genre_id_list(genres: Column | str, genre_ids: Column | str) -> Column:
    """A record's genre ids: those of the detail genres when non-empty, else the listing ids.

    A record with neither gives an empty array.
    """
    genres = _col(genres)
    return F.when(
        F.coalesce(F.size(genres) > 0, F.lit(False)), F.transform(genres, lambda g: g["id"])
    ).otherwise(F.coalesce(_col(genre_ids), F.array().cast("array<int>")))
