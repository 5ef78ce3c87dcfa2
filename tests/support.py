"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from advertmill import schemas
from advertmill.sources.files import input_path
from advertmill.sources.tables import Table

NOON = datetime(2024, 6, 3, 12)


def get_test_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    # Import locally: streaming callbacks keep test modules alive until exit, when DuckDB would report a leak.
    import duckdb

    connection = duckdb.connect()
    for name in schemas.INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'")
    return connection


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def evaluate_column_function(
    spark: SparkSession, function: Callable[[str], Column], texts: Iterable
) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = create_df(spark, "place int, text string", enumerate(texts))
    return [
        value for _, value in sorted(df.select("place", function("text")).collect())
    ]


def list_files(directory) -> list[str]:
    """Recursively list files as sorted relative paths, excluding hidden files such as checksums."""
    files = (path for path in Path(directory).rglob("[!.]*") if path.is_file())
    return sorted(str(path.relative_to(directory)) for path in files)


def fail_first_table_writes():
    """Return a context manager that fails the first write to each table, simulating an interrupted job."""
    original_write = Table._write
    attempted_paths = set()

    def write_with_injected_failure(table, *args):
        if table.path not in attempted_paths:
            attempted_paths.add(table.path)
            raise InterruptedError(f"stopped before writing {table.path}")
        return original_write(table, *args)

    return mock.patch.object(Table, "_write", write_with_injected_failure)


def make_response(seq: int, kind: str, body, **fields) -> dict:
    """Build a raw response row (status 200 by default), serializing a dict or list body as JSON."""
    text = json.dumps(body) if isinstance(body, dict | list) else body
    defaults = {"url": f"https://jobs.example/{seq}", "status": 200, "fetched_at": NOON}
    return {"seq": seq, "kind": kind, "body": text, **defaults, **fields}


def create_responses_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.RESPONSES, rows)


def make_state_script(**states: dict) -> str:
    lines = "".join(
        f"\nwindow.{name} = {json.dumps(state)};" for name, state in states.items()
    )
    return f'<script data-automation="server-state">{lines}\n</script>'


def make_results_page(seq: int, job_ids: list, total=None, **fields) -> dict:
    """Build a search results page response with a job card and a server-state entry for each job ID."""
    total = len(job_ids) if total is None else total
    cards = "".join(
        f'<article data-automation="normalJob"><a data-automation="jobTitle" href="/job/{job_id}">'
        f"Title {job_id}</a></article>"
        for job_id in job_ids
    )
    body = (
        f'<span data-automation="totalJobsCount">{total}</span>'
        f'<div data-automation="searchResults">{cards}</div>'
        + make_state_script(
            APP_REDUX_DATA={"results": {"jobIds": job_ids}}, SK_DL={"jobsCount": total}
        )
    )
    return make_response(seq, "search_page", body, **fields)


def make_detail_page(
    seq: int, job_id, description: str = "Work.", state=None, **fields
) -> dict:
    body = f'<div data-automation="jobAdDetails">{description}</div>'
    body += make_state_script(SK_DL={"jobId": job_id, **(state or {})})
    return make_response(
        seq, "job_page", body, url=f"https://jobs.example/job/{job_id}?a=1", **fields
    )


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df, expected.fetchall())
