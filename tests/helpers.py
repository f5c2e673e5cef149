"""Helpers for building small test tables and comparing results regardless of row order."""

import itertools
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickyard import folders
from clickyard.columns import parse_schema
from clickyard.sources.tables import Table


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(parse_schema(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), parse_schema(schema))


def append_to_table(data_dir: Path, table: Table, rows: Iterable[Sequence]) -> str:
    """Append the rows to a table as a new Parquet file and return the data directory."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(make_arrow_table(table.schema, rows), table_dir / file_name)
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query, loading the tables it references from ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert multiset equality of rows, with 1e-9 relative float tolerance and NaN equal to NaN."""
    actual_rows = sorted(collect_rows(df), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    actual_schema = to_arrow_schema(df.schema)
    assert (actual_schema.names, actual_schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(df, collect_rows(expected))


def assert_count_near(count: int, expected: float) -> None:
    """Assert that a random count is within about six standard deviations of its expected value."""
    assert abs(count - expected) <= 6 * math.sqrt(expected) + 3


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and sum the row counts reported by its completed shuffle stages."""
    df.collect()
    execution = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)\)", plan)
    return sum(int(float(count)) for count in counts)


def list_parquet_files(directory: Path | str) -> list[Path]:
    return sorted(Path(directory).rglob("part-*.parquet"))


@contextmanager
def stopped_at_rename(rename_no: int):
    """Inject a failure just before rename ``rename_no`` (0-based) and expect the block to raise."""
    rename_counter = itertools.count()
    original_move = folders.move

    def move_or_fail(*args):
        if next(rename_counter) >= rename_no:
            raise RuntimeError("a crash made up for the test")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="crash made up"
    ):
        patch.setattr(folders, "move", move_or_fail)
        yield


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that rounding errors do not change how rows are paired."""
    exact_keys = [repr(None if isinstance(value, float) else value) for value in row]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_keys, float_keys


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
