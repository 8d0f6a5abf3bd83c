"""Checks on raw JSON payloads held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object_has_key(body: Column | str, key: str) -> Column:
    """True when ``body`` is a JSON object holding ``key`` (whatever its value).

    Null bodies, text that is not JSON, arrays and scalars give false; keys are
    case-sensitive.
    """
    body = F.col(body) if isinstance(body, str) else body
    # The parsers stop after the first value; text behind it breaks one of these wrappings.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    strict = alone & F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(strict & F.array_contains(F.json_object_keys(body), F.lit(key)), F.lit(False))
