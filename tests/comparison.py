"""Helpers for comparing a DataFrame with the result of a DuckDB query on the same input tables."""

from __future__ import annotations

from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airshed import tables

INPUT_TABLES = (
    *tables.BASE_TABLES,
    *tables.UPDATES,
    tables.DELIVERIES,
    tables.RESPONSES,
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB with each input table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = f"{data_dir}/{table.name}.parquet"
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{path}'")
        return _normalize_timestamps(connection.sql(query).to_arrow_table())


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype) and dtype.tz:
            return pa.timestamp("us", "UTC")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _is_inexact(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype) or pa.types.is_list(dtype)


def _sort_by_exact_columns(table: pa.Table) -> pa.Table:
    exact_columns = [
        field.name for field in table.schema if not _is_inexact(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in exact_columns])


def _to_flat_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
    ).to_numpy()


def assert_matches_sql(
    df: DataFrame,
    query: str,
    data_dir: str,
    *,
    free: Iterable[str] = (),
    ordered: bool = False,
) -> None:
    """Assert that ``df`` and ``query`` have the same schema and rows, with doubles within 1e-9.

    ``free`` lists columns to ignore because SQL cannot reproduce them, such as messages and run
    timestamps.
    """
    actual = _normalize_timestamps(df.toArrow()).drop_columns(list(free))
    expected = run_sql(query, data_dir)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    if not ordered:
        actual = _sort_by_exact_columns(actual)
        expected = _sort_by_exact_columns(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if _is_inexact(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {field.name} differ"
            np.testing.assert_allclose(
                _to_flat_numpy(actual_col),
                _to_flat_numpy(expected_col),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            actual_row = actual.slice(mismatch_index, 1).to_pylist()
            expected_row = expected.slice(mismatch_index, 1).to_pylist()
            raise AssertionError(
                f"{field.name} differs:\n{actual_row}\nexpected\n{expected_row}"
            )
