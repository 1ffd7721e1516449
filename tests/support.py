"""Helpers for running DuckDB on the tables and for comparing results."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.tables import TABLE_SCHEMAS


class SimulatedJobFailure(Exception):
    """Stands in for a job being killed."""


def stop(*_args, **_kwargs):
    """A replacement for the step at which a test stops a job."""
    raise SimulatedJobFailure


def as_utc(wall: datetime | None, zone: str) -> datetime | None:
    """The UTC time for a wall clock by Python's rules; None if it occurs twice or never."""
    if wall is None:
        return None
    readings = {
        wall.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(UTC)
        for fold in (0, 1)
    }
    return readings.pop().replace(tzinfo=None) if len(readings) == 1 else None


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """DuckDB's answer to a statement over the tables in a folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """The rows of either engine as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_by_key(result: DataFrame, *key: str) -> dict:
    """The rows by their key, which has to be unique."""
    rows = result.collect()
    by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Names, types and rows agree in any order; doubles may differ in their last digits."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    inexact = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact = [name for name in actual.column_names if name not in inexact]
    order = [(name, "ascending") for name in exact + inexact]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for found, wanted in zip(
        collect_tuples(actual.select(exact)), collect_tuples(expected.select(exact))
    ):
        assert found == wanted, (exact, found, wanted)
    for name in inexact:
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-11,
            atol=1e-8,
            err_msg=name,
        )
