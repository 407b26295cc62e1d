"""Compare Spark and DuckDB results as multisets of normalized rows."""

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from swapmeet.plans.catalog import Job, load_sql_definition


def plain(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return plain(list(value.values()))
    return tuple(map(plain, value)) if isinstance(value, list) else value


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(zip(*[map(plain, column.to_pylist()) for column in table.columns]))


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql_definition(
    job: Job, result: DataFrame, data_dir: Path | str
) -> None:
    """Assert that ``result`` has the same columns and rows as the job's SQL definition run on ``data_dir``."""
    expected_table = run_sql(load_sql_definition(job), data_dir)
    assert result.columns == expected_table.column_names
    actual = to_multiset(result)
    expected = to_multiset(expected_table)
    assert (list(expected - actual)[:3], list(actual - expected)[:3]) == ([], [])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
