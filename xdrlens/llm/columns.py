"""Names for the columns that jobs add to tables of any layout."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with further underscores in front while ``table`` has a column called so."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
