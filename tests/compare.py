"""Helpers for comparing results with each other and with the reference SQL."""

import csv
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from peershelf import equivalent_sql
from peershelf.sources.schemas import SCHEMAS


class SqlResults:
    """Runs the reference SQL in DuckDB against one input directory. Each relation is materialized once."""

    def __init__(self, data_dir: str, extra_tables: tuple[str, ...] = ()):
        self._db = duckdb.connect()
        self._built = set()
        for table in (*SCHEMAS, *extra_tables):
            self._db.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def run(self, sql: str) -> pa.Table:
        return pa.table(self._db.sql(sql))

    def query(self, sql: str) -> pa.Table:
        """Run `sql` after materializing the relations it depends on."""
        for name in equivalent_sql.resolve_dependencies(sql):
            if name not in self._built:
                self._db.execute(
                    f"CREATE TABLE {name} AS {equivalent_sql.definitions()[name]}"
                )
                self._built.add(name)
        return self.run(sql)

    def table(self, name: str, period: date | None = None) -> pa.Table:
        return self.query(equivalent_sql.selection(name, period))

    def frame(self, name: str, period: date | None = None) -> pd.DataFrame:
        return self.table(name, period).to_pandas()


def _to_arrow(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data if isinstance(data, pa.Table) else data.toArrow()


def assert_same_rows(
    actual, expected, rtol: float = 1e-9, atol: float = 2e-9, typed: bool = True
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    if typed:
        assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left, right = pc.list_flatten(left), pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=rtol, atol=atol, err_msg=name
            )
        elif not left.equals(right):
            mismatch_index = next(
                index for index, (x, y) in enumerate(zip(left, right)) if x != y
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as sorted tuples, or as plain values for a single column. Nulls sort first."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for value, in rows]


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of all CSV files under `folder` in path order, without using Spark."""
    rows = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by `explain`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
