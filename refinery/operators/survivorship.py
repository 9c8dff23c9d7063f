"""Field-level survivorship: one record from many, each field from its best source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def surviving(fields: Mapping[str, Column], order: Sequence[Column]) -> dict[str, Column]:
    """For each field an aggregate: its value in the first row, in ascending ``order``,
    where it is not NULL.  All fields are found in one grouping, and rows are
    combined before the shuffle.  To take columns together, pass them as a struct
    that is NULL where none is known."""
    def first_known(value: Column) -> Column:
        row = F.struct(*(o.alias(f"o{k}") for k, o in enumerate(order)), value.alias("value"))
        return F.min(F.when(value.isNotNull(), row))["value"]

    return {name: first_known(value) for name, value in fields.items()}
