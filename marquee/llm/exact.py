"""Passing rows through pandas without damage to integers.

pandas turns an integer column with a null into doubles, which round ids above 2**53.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_in_pandas(rows: DataFrame, run: Callable, schema: T.StructType | str, numeric: tuple[str, ...] = ()) -> DataFrame:
    """``rows.mapInPandas(run, schema)``, with long columns as text on the way.

    ``run`` may only pass these columns on. It gets those named in ``numeric`` as numbers.
    """
    schema = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    carried = {f.name for f in rows.schema if isinstance(f.dataType, T.LongType)} - set(numeric)
    carried &= set(schema.names)
    as_text = rows.withColumns({c: F.col(f"`{c}`").cast("string") for c in carried})
    fields = [T.StructField(f.name, T.StringType() if f.name in carried else f.dataType) for f in schema]
    found = as_text.mapInPandas(run, T.StructType(fields))
    return found.withColumns({c: F.col(f"`{c}`").cast("long") for c in carried})
