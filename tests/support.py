"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from shelfsync.operators.ordered import ROWS_PER_RANGE_SETTING
from shelfsync.plans.sql import statement
from shelfsync.schemas import TABLE_SCHEMAS
from shelfsync.sinks.dataset import Commit, Table
from shelfsync.storage import ScratchFolder

NOON = datetime(2025, 3, 11, 12)

# Lower the threshold so that a key with only a few rows is treated as a hot key.
SMALL_RANGE_CONF = {ROWS_PER_RANGE_SETTING: "5"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of input table `table_name`. Omitted columns are null."""
    return spark.createDataFrame(
        arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_landing_file(folder: Path, table_name: str, records: Iterable[dict]) -> None:
    """Add a Parquet file for `table_name` to a landing directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table_name, records),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def page(
    feed: str, body: object, run_id: int = 1, page_no: int = 1, **columns: object
) -> dict:
    """Build a landed API page record. The body is serialized as JSON unless it is a string or None."""
    return {
        "run_id": run_id,
        "feed": feed,
        "page_no": page_no,
        "shop_id": 1,
        "platform": feed.split("_")[0],
        "page_size": 50,
        "fetched_at": NOON,
        "landed_at": NOON,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def listing_body(*ids: object, more: bool = False, **pagination: object) -> dict:
    items = [{"item_id": item_id, "item_status": "NORMAL"} for item_id in ids]
    return {
        "error": "",
        "response": {"item": items, "has_next_page": more, **pagination},
    }


def details_body(*records: dict) -> dict:
    return {"error": "", "response": {"item_list": list(records)}}


def redmart_body(titles: Mapping[int, str | None]) -> dict:
    return {
        "code": "0",
        "result": {
            "data": [{"rpc": rpc, "title": title} for rpc, title in titles.items()]
        },
    }


def lazada_body(*records: dict) -> dict:
    return {"code": "0", "data": {"products": list(records)}}


def make_product(platform_id: str, store_id: str = "shopee", **columns: object) -> dict:
    return {"platform_id": platform_id, "store_id": store_id, **columns}


def staged(run_id: int, platform_id: str, seq: int = 0, **columns: object) -> dict:
    return {
        "run_id": run_id,
        "seq": seq,
        "shop_id": 1,
        "extracted_at": NOON,
        **make_product(platform_id, **columns),
    }


def _to_hashable(value: object) -> object:
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*(columns or df.columns))
    return [
        _to_hashable(row) for row in selected_df.orderBy(*selected_df.columns).collect()
    ]


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression over the `text` column for each value in `texts`."""
    input_df = spark.createDataFrame(
        pa.table({"text": pa.array(list(texts), pa.string())})
    )
    return [row[0] for row in input_df.select(expression).collect()]


def query_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        relation = conn.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    columns, expected_rows = query_sql(data_dir, statement(query_name))
    assert df.columns == columns
    actual = Counter(map(_to_hashable, df.collect()))
    expected = Counter(map(_to_hashable, expected_rows))
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check(name)` for each selected test using the fixture. Small queries finish much faster concurrently."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _plan_nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _plan_nodes(node.plan())
    for i in range(node.children().size()):
        yield from _plan_nodes(node.children().apply(i))


def capture_plan_metrics(
    monkeypatch: pytest.MonkeyPatch, node_name: str, metric: str
) -> list[int]:
    """Return a list that accumulates `metric` from each `node_name` plan node in subsequent scratch writes."""
    values, original_store = [], ScratchFolder.store

    def spy_store(folder: ScratchFolder, df: DataFrame, *args) -> DataFrame:
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        nodes = [node for node in _plan_nodes(plan) if node.nodeName() == node_name]
        values.extend([node.metrics().apply(metric).value() for node in nodes])
        return original_store(folder, df, *args)

    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    return values


def capture_writes(monkeypatch: pytest.MonkeyPatch) -> dict[str, list[DataFrame]]:
    """Return a dict that accumulates subsequently written DataFrames, keyed by table name or `scratch`."""
    writes = defaultdict(list)
    original_write = Commit._write
    original_store = ScratchFolder.store

    def spy_write(commit: Commit, table: Table, df: DataFrame, *args, **kwargs) -> list:
        writes[table.name].append(df)
        return original_write(commit, table, df, *args, **kwargs)

    def spy_store(folder: ScratchFolder, df: DataFrame, *args) -> DataFrame:
        writes["scratch"].append(df)
        return original_store(folder, df, *args)

    monkeypatch.setattr(Commit, "_write", spy_write)
    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    # Captured DataFrames must stay readable after their job. Scratch folders are still deleted when the session ends.
    monkeypatch.setattr(ScratchFolder, "discard", lambda _: None)
    return writes


def scanned_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of rows read by each scan. Reused exchanges add no scans."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    scans = (node for node in _plan_nodes(plan) if node.nodeName().startswith("Scan"))
    return [scan.metrics().apply("numOutputRows").value() for scan in scans]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
