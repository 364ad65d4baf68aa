"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brandwise.sources.tables import SCHEMAS


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert rows to an Arrow table. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table in ``SCHEMAS`` to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(rows_by_table.get(name, ()), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(rows, schema), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match ``expected`` in any order, comparing floats within ``tolerance``."""
    actual, expected = collect_rows(result), sort_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right, tolerance)
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in an in-process DuckDB, with a view for each input table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as a SQL query over the tables in ``data_dir``."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_rows(actual, collect_rows(expected))


def data_files(data_dir: str) -> list[Path]:
    """Recursively list the Spark part files under a local directory."""
    return sorted(Path(data_dir).rglob("part-*"))


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows written by its shuffle exchanges."""

    def sum_shuffle_records(plan: Any) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(
                plan.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else plan.plan()
            )
        n_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return n_records + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffles_of_writes() -> Iterator[list[int]]:
    """Yield a list that records :func:`count_shuffled_rows` for each Parquet write in the ``with`` block."""

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        counts.append(count_shuffled_rows(writer._df))
        original_parquet(writer, path)

    counts = []
    original_parquet = DataFrameWriter.parquet
    with patch.object(DataFrameWriter, "parquet", spy_parquet):
        yield counts


def collect_vectors(df: DataFrame) -> dict[object, np.ndarray]:
    """Collect the ``features`` vectors into a dict keyed by the first column."""
    return {row[0]: np.array(row["features"]) for row in df.collect()}


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(x, y, tolerance) for x, y in zip(left, right)
        )
    return False
