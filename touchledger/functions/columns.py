"""Helpers for referencing and comparing columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def nulls_last_key(*names: str) -> Column:
    """Build a struct sort key that orders by each column ascending, with nulls last."""
    key_pairs = (
        (F.isnull(name).alias(f"{name}_missing"), F.col(name)) for name in names
    )
    return F.struct(*(column for pair in key_pairs for column in pair))
