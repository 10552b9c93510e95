"""Building unified records from parsed feed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.schemas import UNIFIED_FIELDS


def unified(df: DataFrame, keep: list[str] | None = None, **values: Column) -> DataFrame:
    """Select the 16 unified fields, in order, from column expressions; missing ones are null.

    Columns named in ``keep`` follow the unified fields unchanged.
    """
    cols = []
    for name, dtype in UNIFIED_FIELDS:
        value = values.get(name)
        cols.append((value if value is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols, *(keep or []))
