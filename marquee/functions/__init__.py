"""Column expressions: numeral and date parsing, text rules, genre choice, rounding, labels.

Every function returns a native Spark ``Column``, so the work stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from marquee.functions.labels import budget_tier, decade, performance
from marquee.functions.parsing import (
    genre_id_list,
    integral_numeral,
    iso_date,
    language_code,
    numeral_double,
    title_fallback,
)
from marquee.functions.payload import json_object_has_key
from marquee.functions.rounding import round_half_even

__all__ = [
    "budget_tier",
    "decade",
    "genre_id_list",
    "integral_numeral",
    "iso_date",
    "json_object_has_key",
    "language_code",
    "numeral_double",
    "performance",
    "round_half_even",
    "title_fallback",
]
