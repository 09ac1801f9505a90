"""Shared test helpers for building small DataFrames and comparing results."""

import io
import json
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.schemas import EVENT_LOG, MESSAGES, Schema

START = datetime(2019, 10, 1, tzinfo=UTC)


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def table(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples in column order or from dicts, where missing keys become null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    if not records:
        return schema.empty(spark)
    return spark.createDataFrame(pa.Table.from_pylist(records, schema.arrow()))


def make_event_log(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    """Create an event log that defaults to sequential IDs and timestamps one second apart."""
    rows = (
        {"event_id": i, "event_time": timestamp_at(i), **event}
        for i, event in enumerate(events)
    )
    return table(spark, EVENT_LOG, rows)


def payload(
    session: str, event_type: str = "view", second: float = 0, **fields: object
) -> bytes:
    event_time = f"{timestamp_at(second):%Y-%m-%d %H:%M:%S}"
    message = {
        "user_session": session,
        "event_type": event_type,
        "event_time": event_time,
    }
    return json.dumps(message | fields).encode()


def make_messages(
    spark: SparkSession, messages: Iterable[tuple[float, bytes]], start_offset: int = 0
) -> DataFrame:
    """Create topic rows with consecutive offsets from (arrival second, payload) pairs."""
    rows = (
        (0, offset, timestamp_at(second), body)
        for offset, (second, body) in enumerate(messages, start_offset)
    )
    return table(spark, MESSAGES, rows)


def _row_sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so floating-point error cannot misalign compared rows."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{value + 0.0:.7e}" if isinstance(value, float) else str(value)
        for value in values
    ]


def _to_sorted_tuples(arrow_table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True),
        key=_row_sort_key,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timezone-aware timestamps."""
    return _to_sorted_tuples((df.selectExpr(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the operator tree of the physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue().split("\n\n")[0]


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(dtype)
        else str(getattr(dtype, "value_type", dtype))
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_same_table(found: pa.Table, wanted: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (found, wanted)
    ]
    assert schemas[0] == schemas[1], schemas
    assert found.num_rows == wanted.num_rows, (found.num_rows, wanted.num_rows)
    for row, expected in zip(
        _to_sorted_tuples(found.cast(wanted.schema)),
        _to_sorted_tuples(wanted),
        strict=True,
    ):
        assert all(map(_values_match, row, expected)), (row, expected)


def auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC AUC from the Mann-Whitney U statistic, using average ranks for ties."""
    ranks = pd.Series(np.asarray(scores, dtype=float)).rank()
    is_positive = np.asarray(labels) == 1
    u_statistic = (
        ranks[is_positive].sum() - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())
