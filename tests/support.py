"""Helpers for building small inputs and comparing results."""

import io
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyfolio.analytics.series import ReturnMatrix
from tallyfolio.functions.frames import create_small_frame
from tallyfolio.queries.catalog import build_standalone_sql
from tallyfolio.sources.readers import table_path
from tallyfolio.sources.schemas import SCHEMAS
from tallyfolio.storage.folders import Folder


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    assert set(rows_by_table) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_table(
            Path(table_path(str(data_dir), name)), name, rows_by_table.get(name, [])
        )
    return str(data_dir)


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL file in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "3GB", "temp_directory": ""}
    ) as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(build_standalone_sql(name)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance as summation order can vary."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            actual_col = actual_col.fill_null(0).to_numpy()
            expected_col = expected_col.fill_null(0).to_numpy()
            scale = np.abs(expected_col[np.isfinite(expected_col)]).max(initial=1)
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-8,
                atol=1e-11 * scale,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{field.name}: {_find_first_mismatch(actual_col, expected_col)}"


def load_2025_returns(
    data_dir: str, min_observations: int, tickers: Collection[str] | None = None
) -> pd.DataFrame:
    """Load plausible returns pivoted by date and ticker, dropping tickers with too few observations or constant returns."""
    returns = run_reference_sql(data_dir, "daily_returns").to_pandas(
        date_as_object=False
    )
    filtered = returns.query(
        "plausible and date >= '2025'"
        + ("" if tickers is None else " and ticker in @tickers")
    )
    pivoted = filtered.pivot(
        index="date", columns="ticker", values="log_return"
    ).rename_axis(columns=None)
    return pivoted.loc[
        :, (pivoted.count() >= min_observations) & (pivoted.nunique() > 1)
    ].dropna(how="all")


def make_return_matrix(
    spark: SparkSession, returns: Mapping[str, np.ndarray]
) -> ReturnMatrix:
    """Build a ReturnMatrix from each ticker's log returns, assigned to consecutive days."""
    end_date = date(2025, 12, 31)
    rows = [
        (ticker, end_date - timedelta(lag), log_return)
        for ticker in returns
        for lag, log_return in enumerate(returns[ticker][::-1])
    ]
    return ReturnMatrix.of_year(
        create_small_frame(spark, rows, "ticker string, date date, log_return double"),
        end_date,
        1,
    )


class Crash(Exception):
    """Simulated application crash."""


@contextmanager
def crashing_after_write(path_part: str) -> Iterator[None]:
    """Raise ``Crash`` immediately after a write to a folder whose path contains ``path_part``."""
    original_write = Folder.write

    def write_then_crash(folder: Folder, df: DataFrame, **options) -> None:
        original_write(folder, df, **options)
        if path_part in folder.path:
            raise Crash(folder.path)

    with mock.patch.object(Folder, "write", write_then_crash):
        yield


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )


def _find_first_mismatch(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> tuple:
    return next(
        pair
        for pair in zip(actual.to_pylist(), expected.to_pylist())
        if pair[0] != pair[1]
    )
