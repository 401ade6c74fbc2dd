"""Merge runs whose records may later need to be retracted from the catalog.

A late-arriving page can terminate its feed after subsequent pages have already been merged. This only happens to
runs with a gap in their page numbers. Records from such runs are *provisional*. While a product's top-ranked row is
provisional, its merge candidates are stored in the `contenders` table. Retracting a record then only requires
merging those few rows, with no history scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    first,
    lag,
    lit,
    row_number,
    when,
)

from shelfsync.catalog.merge import (
    ARRIVAL,
    CATALOG,
    ORIGIN,
    ORIGIN_TYPE,
    PRECEDENCE,
    with_arrival_order,
    is_large_load,
)
from shelfsync.operators.keyed import semi_join, latest_per_key, lookup_join
from shelfsync.schemas import PRODUCT_KEY, PRODUCT_SCHEMA
from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import Commit, Table
from shelfsync.storage import materialize

MERGE_CANDIDATES = Table(
    "contenders",
    f"{PRODUCT_SCHEMA}, {ORIGIN} {ORIGIN_TYPE}, provisional boolean",
    key=PRODUCT_KEY,
)

# `ARRIVAL` values for existing catalog rows and stored merge candidates, respectively.
_HELD, _CONTENDING = 0, 1


def merge_runs(
    commit: Commit,
    incoming: DataFrame,
    record_counts: Mapping[str, int],
    runs: DataFrame,
) -> DataFrame:
    """Replace all rows previously merged from `runs` with `incoming`, and recompute the latest row per product.

    `runs` has one row per `run_id`, with a `provisional` flag. `record_counts` is an upper bound on the incoming
    row count for each store in those runs. A small load reads and writes only the products that the runs contain
    or previously had candidates for.

    Returns the keys newly inserted into the catalog. They remain readable until the enclosing `scratch_scope` exits.
    """
    if not (stores := list(record_counts)):
        return incoming.select(*PRODUCT_KEY).limit(0)
    runs = runs.select("run_id", "provisional")
    incoming = lookup_join(
        incoming.withColumn("run_id", _source_run_id()), runs, ["run_id"], "inner"
    )
    incoming = _prune_candidates(incoming.select(*MERGE_CANDIDATES.columns))
    store_filter = col("store_id").isin(stores)
    existing, candidates = commit.read(CATALOG, stores), commit.read(
        MERGE_CANDIDATES
    ).filter(store_filter)
    is_replaced = _source_run_id() == col("run_id")
    if is_large_load(commit, sum(record_counts.values()), stores):
        write_catalog = partial(commit.replace, CATALOG, partitions=stores)
        write_candidates = partial(_replace_candidates, commit, store_filter)
    else:
        incoming = materialize(incoming)
        affected = incoming.unionByName(candidates.join(runs, is_replaced, "left_semi"))
        existing, candidates = (
            semi_join(rows, affected, PRODUCT_KEY) for rows in (existing, candidates)
        )
        write_catalog = partial(commit.upsert, CATALOG, clear=candidates)
        write_candidates = partial(commit.upsert, MERGE_CANDIDATES, clear=candidates)
    candidates = candidates.join(
        runs.select("run_id", lit(True).alias("withdrawn")), is_replaced, "left"
    )
    resolved = _resolve_candidates(
        _filter_active_candidates(
            with_arrival_order(existing, candidates.drop("run_id"), incoming)
        )
    )

    # Put unresolved and newly inserted products in their own partition, so only the catalog write scans the rest.
    partitioned = materialize(
        resolved.withColumn("apart", col("undecided") | col("gained")),
        partition_by="apart",
    )
    latest_rows = partitioned.filter("leads").drop(
        "provisional", "gained", "leads", "undecided", "apart"
    )
    unresolved = partitioned.filter("apart and undecided").select(
        *MERGE_CANDIDATES.columns
    )
    run_concurrently(
        commit.spark,
        lambda: write_catalog(latest_rows),
        lambda: write_candidates(unresolved),
    )
    return partitioned.filter("apart and gained and leads").select(*PRODUCT_KEY)


def _source_run_id() -> Column:
    return col(ORIGIN)["run_id"]


def _prune_candidates(rows: DataFrame) -> DataFrame:
    """Keep each product's latest non-provisional row and its latest row from each provisional run."""
    tagged = with_arrival_order(rows).withColumn(
        "_run", when(col("provisional"), _source_run_id())
    )
    return latest_per_key(tagged, [*PRODUCT_KEY, "_run"], PRECEDENCE).drop(
        "_run", ARRIVAL
    )


def _precedence_window() -> WindowSpec:
    """Return a window partitioned by product key and ordered by descending precedence.

    After `_prune_candidates`, even a hot key has at most one row per provisional run, plus three others.
    """
    return Window.partitionBy(*PRODUCT_KEY).orderBy(*map(desc, PRECEDENCE))


def _filter_active_candidates(rows: DataFrame) -> DataFrame:
    """Flag new products as `gained`. Drop `withdrawn` candidates and catalog rows that duplicate a candidate."""
    arrival = col(ARRIVAL)
    origin = col(ORIGIN)
    window = _precedence_window()
    is_new = (
        F.min(arrival).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        != _HELD
    )
    # A duplicate catalog row has the same origin as its candidate, so it sorts immediately after it.
    is_duplicate = (arrival == _HELD) & (
        lag(when(arrival == _CONTENDING, origin)).over(window) == origin
    )
    flagged = rows.withColumns(
        {"gained": is_new, "withdrawn": coalesce("withdrawn", is_duplicate, lit(False))}
    )
    return flagged.filter("not withdrawn").drop("withdrawn")


def _resolve_candidates(rows: DataFrame) -> DataFrame:
    """Keep each product's top-ranked row (`leads`), plus its fallbacks if that row is provisional (`undecided`)."""
    running_window = _precedence_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_provisional = col("provisional").eqNullSafe(True)
    flags = {
        "leads": row_number().over(running_window) == 1,
        "undecided": first(is_provisional).over(running_window),
        "may_lead": is_provisional
        | (count_if(~is_provisional).over(running_window) == 1),
    }
    return (
        rows.withColumns(flags)
        .filter("leads or (undecided and may_lead)")
        .drop("may_lead", ARRIVAL)
    )


def _replace_candidates(commit: Commit, is_replaced: Column, rows: DataFrame) -> None:
    retained = commit.read(MERGE_CANDIDATES).filter(~is_replaced.eqNullSafe(True))
    commit.replace(MERGE_CANDIDATES, rows.unionByName(retained))
