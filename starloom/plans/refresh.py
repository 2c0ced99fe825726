"""Loading the warehouse: full refresh, appends and relinking.

A full refresh builds every declared table from the sources, resolves the
declared links of each fact against the dimensions written in the same run,
and only then switches all tables to their new versions, in one step. Rows that
other writers, such as streams, have added since the refresh began are carried over
with keys that follow the new ones. Each finished table
is recorded under the run's id, so a refresh that was stopped part way and is
started again with the same load time, settings and source files reuses what was
finished and redoes the rest; the switch happens once everything is written. A
published run is closed, and changed source files start a new one.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import init_foreign_keys
from starloom.operators.links import Link, resolve_surrogate
from starloom.plans.layout import DEFAULT_LOAD_TS, build_table, layout_rows
from starloom.plans.mapping import COLUMN_MAPPING
from starloom.plans.tables import DEFAULT_LINKS, TableSpec, refresh_specs
from starloom.session import scratch_tables
from starloom.sources.warehouse import Part, Snapshot, TableChanged, TableState, Warehouse, merged_columns, with_parts

#: About how many bytes a merged file of a table has.
MERGED_FILE_BYTES = 256 << 20


class RefreshStopped(RuntimeError):
    """A refresh was stopped on purpose after some tables were written."""


def run_id_for(
    spark: SparkSession, load_ts: _dt.datetime | str, sources: Mapping[str, DataFrame], *settings: object
) -> str:
    """A run id from the load time, the settings and the source files with their sizes and times.

    A file that was overwritten in place so gives another id. Folders are listed
    once each, not file by file.
    """
    files = sorted({f for df in sources.values() for f in df.inputFiles()})
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    states = []
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        path = hadoop.Path(spark._jvm.java.net.URI(folder))
        for status in path.getFileSystem(conf).listStatus(path):
            states.append((folder, status.getPath().getName(), status.getLen(), status.getModificationTime()))
    digest = hashlib.sha1(repr((str(load_ts), files, sorted(states), settings)).encode("utf-8")).hexdigest()[:16]
    stamp = str(load_ts).replace(" ", "T").replace(":", "").replace("-", "")
    return f"run-{stamp}-{digest}"


def new_run_id(purpose: str) -> str:
    """An id that no other run has, so that nothing is resumed."""
    return f"{purpose}-{uuid.uuid4().hex[:16]}"


def link_table(
    df: DataFrame,
    links: Sequence[Link],
    dimensions: Mapping[str, DataFrame],
) -> DataFrame:
    """Resolve each link of ``df`` against its dimension, or against ``df`` itself where none is given."""
    out = df
    for link in links:
        out = resolve_surrogate(out, link.column, dimensions.get(link.target_table, df), link.target_column)
    return out


def _count_report(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(name, int(n)) for name, n in counts.items()], "table_name string, row_count bigint"
    )


def load_specs(
    warehouse: Warehouse,
    specs: Mapping[str, TableSpec],
    load_ts: _dt.datetime | str,
    run_id: str,
    *,
    links: Sequence[Link] = DEFAULT_LINKS,
    stop_after: int | None = None,
) -> dict[str, list[Part]]:
    """Write each spec (resuming a run), linking facts to dimensions of this run.

    Returns the parts of every table; nothing is published here.
    """
    for spec in specs.values():
        spec.check_columns()
        layout_rows(spec)
    by_table: dict[str, list[Link]] = {}
    for link in links:
        by_table.setdefault(link.table, []).append(link)
    written: dict[str, list[Part]] = {}
    fresh = 0
    for name, spec in specs.items():
        done = warehouse.finished(run_id, name)
        if done is not None:
            written[name] = done
            continue
        table_links = by_table.get(name, [])
        dims = {}
        for link in table_links:
            target = link.target_table
            if link.foreign_table and target != name:
                if target not in written:
                    raise ValueError(f"{name} links to {target}, which is not loaded before it")
                dims[target] = warehouse.read_parts(written[target])
        with scratch_tables(warehouse.spark):
            df = link_table(build_table(spec, load_ts), table_links, dims)
            written[name] = warehouse.write_parts(name, df, run_id)
        warehouse.record_run(run_id, name, written[name])
        fresh += 1
        if stop_after is not None and fresh >= stop_after:
            raise RefreshStopped(f"stopped after writing {fresh} tables")
    return written


def full_refresh(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    target: str,
    load_ts: _dt.datetime | str = DEFAULT_LOAD_TS,
    *,
    mapping=COLUMN_MAPPING,
    links: Sequence[Link] = DEFAULT_LINKS,
    run_id: str | None = None,
    stop_after: int | None = None,
    specs: Mapping[str, TableSpec] | None = None,
    audit: Callable[[Mapping[str, DataFrame]], None] | None = None,
) -> DataFrame:
    """Rebuild the declared tables into ``target`` and switch them together.

    Any failure (a conflict between copies, a count check, a value that does
    not fit) raises before a table is switched. Tables of ``target`` that the
    run does not declare are left alone. Returns one row per written table
    with its row count.

    ``sources`` have to hold what the tables were loaded with when the run began. Rows
    added to a table after that, by appends or streams, are kept: see ``carry_over``.
    If another refresh has switched a table meanwhile, this raises ``TableChanged``.
    ``audit`` gets the new tables when all are written; if it raises, the old ones stay.
    """
    warehouse = Warehouse(spark, target)
    specs = specs if specs is not None else refresh_specs(sources, mapping)
    declared = [(name, spec.frame.columns) for name, spec in specs.items()]
    run_id = warehouse.open_run(run_id or run_id_for(spark, load_ts, sources, mapping, links, declared))
    since = warehouse.begin_run(run_id)
    written = load_specs(warehouse, specs, load_ts, run_id, links=links, stop_after=stop_after)
    if audit:
        audit({name: warehouse.read_parts(parts) for name, parts in written.items()})
    carry_over(warehouse, since, written, specs, links, run_id)
    warehouse.close_run(run_id)
    return _count_report(spark, {n: sum(p.rows for p in parts) for n, parts in written.items()})


def carry_over(
    warehouse: Warehouse, since: Snapshot, written: Mapping[str, list[Part]],
    specs: Mapping[str, TableSpec], links: Sequence[Link], run_id: str,
) -> None:
    """Switch all tables to the parts ``written``, keeping rows added after ``since``.

    Added rows are those with keys above the table's largest one in ``since``. They are
    written again with keys that follow the new ones, and their foreign keys are resolved
    against the new dimensions. That repeats until no writer has added more in
    the meantime, each time with the new rows alone.
    """
    parts = {name: list(own) for name, own in written.items()}
    seen = {name: since.state(name).max_key for name in parts}
    while True:
        now = warehouse.snapshot()
        for name, own in parts.items():
            state = now.state(name)
            if state.build != since.state(name).build:
                raise TableChanged(f"another refresh has replaced {name}")
            added = [p for p in state.parts if (p.max_key or 0) > seen[name]]
            if not added:
                continue
            key = f"`{state.columns[0].name}`"
            shift = max((p.max_key for p in own if p.max_key is not None), default=0) - seen[name]
            rows = now.read(name, added).where(F.col(key) > seen[name]).withColumn(state.columns[0].name, F.col(key) + shift)
            slots = [c for c in specs[name].foreign_keys if f"SK_{c}" in rows.columns]
            table_links = [link for link in links if link.table == name]
            dims = {link.target_table: warehouse.read_parts(parts[link.target_table]) for link in table_links if link.target_table in parts}
            with scratch_tables(warehouse.spark):
                rows = link_table(init_foreign_keys(rows, slots).select(*state.columns.fieldNames()), table_links, dims)
                own += warehouse.write_parts(name, rows, run_id, label="added")
            seen[name] = state.max_key

        def switch(current: Snapshot) -> dict[str, TableState]:
            if any(current.state(name).version != now.state(name).version for name in parts):
                raise TableChanged("rows were added")
            return {current.name(n): with_parts(n, current.state(n), own, rebuilt=True) for n, own in parts.items()}

        try:
            warehouse.commit(switch)
        except TableChanged:
            continue
        return


def append_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    load_ts: _dt.datetime | str,
    *,
    links: Sequence[Link] = (),
    run_id: str | None = None,
) -> list[Part]:
    """Append a new load of ``spec`` to its table, continuing the key sequence.

    Nothing is deduplicated. The rows may have more or fewer business columns than
    the table: it gets the new ones, and whatever a row lacks is NULL. A column that
    has another type than in the table, or comes from an extract where it had another
    type, raises ``ColumnTypeChanged`` before the table is touched. If another writer
    switches the table meanwhile, the rows are written again with keys that
    follow its rows.
    """
    table = warehouse.resolve_name(spec.name)
    if table not in warehouse.snapshot().tables:
        raise ValueError(f"{table} is not a published warehouse table")

    def write(now: Snapshot, start: int) -> list[Part]:
        dims = {link.target_table: now.read(link.target_table) for link in links if link.target_table != table}
        rows = build_table(spec, load_ts, start=start)
        merged_columns(table, now.state(table).columns, rows.schema)
        df = link_table(rows, links, dims)
        return warehouse.write_parts(table, df, run_id or new_run_id("append"), label="append")

    return add_parts(warehouse, table, write, links=links)


def add_parts(
    warehouse: Warehouse, table: str, write: Callable[[Snapshot, int], list[Part]],
    batches: Mapping[str, int] | None = None, *, links: Sequence[Link] = (),
) -> list[Part]:
    """Add what ``write`` writes to the table.

    ``write`` gets the current version of the warehouse and the key that follows the
    table's largest. It is called again if the table has changed by the time its parts
    are there, or if a dimension that they link to was built anew and has other keys.
    """
    while True:
        now = warehouse.snapshot()
        state = now.state(table)
        with scratch_tables(warehouse.spark):
            parts = [p for p in write(now, state.max_key + 1) if p.rows]
        if not parts and not batches:
            return []

        def add(current: Snapshot) -> dict[str, TableState]:
            rebuilt = [l.target_table for l in links if current.state(l.target_table).build != now.state(l.target_table).build]
            if rebuilt or current.state(table).version != state.version:
                raise TableChanged(f"{[*rebuilt, table][0]} has changed")
            return {current.name(table): with_parts(table, state, (*state.parts, *parts), batches)}

        try:
            warehouse.commit(add)
        except TableChanged:
            continue
        return parts


def relink(
    warehouse: Warehouse,
    links: Sequence[Link],
    *,
    run_id: str | None = None,
) -> dict[str, list[Part]]:
    """Resolve ``links`` again on the stored tables; returns the parts written.

    Only foreign keys that are 0 can change, so only parts that hold some are read,
    and they are replaced only if a key was found. All tables are read from one version of
    the warehouse. A table whose parts another writer replaces meanwhile is done again.
    """
    run_id = run_id or new_run_id("relink")
    written = {}
    for table in dict.fromkeys(warehouse.resolve_name(link.table) for link in links):
        own = [link for link in links if link.table.lower() == table.lower()]
        while table not in written:
            now = warehouse.snapshot()
            waiting = [p for p in now.state(table).parts if any(p.unresolved.get(link.surrogate_column) for link in own)]
            written[table] = []
            if not waiting:
                break
            dims = {link.target_table: now.read(link.target_table) for link in own}
            with scratch_tables(warehouse.spark):
                parts = warehouse.write_parts(table, link_table(now.read(table, waiting), own, dims), run_id, label="relink")
            if _unresolved(parts) < _unresolved(waiting):
                try:
                    warehouse.exchange_parts(table, waiting, parts)
                    written[table] = parts
                except TableChanged:
                    del written[table]
    return written


def _unresolved(parts: Iterable[Part]) -> int:
    return sum(sum(p.unresolved.values()) for p in parts)


def merge_parts(warehouse: Warehouse, table: str, *, file_bytes: int = MERGED_FILE_BYTES, run_id: str | None = None) -> list[Part]:
    """Write the small parts of a table together into files of about ``file_bytes``; returns the new parts.

    Parts of at least half that size stay as they are. No row changes, and each is seen
    once at any time. Streams and appends may go on: what they add meanwhile stays
    beside the merged parts. Merged rows are ordered by key, each file holding a range.
    """
    table, run_id = warehouse.resolve_name(table), run_id or new_run_id("merge")
    while True:
        now = warehouse.snapshot()
        small = [p for p in now.state(table).parts if p.size < file_bytes / 2]
        if len(small) < 2:
            return []
        rows, key = now.read(table, small), now.state(table).columns[0].name
        files = math.ceil(sum(p.size for p in small) / file_bytes)
        rows = rows.repartitionByRange(files, key) if files > 1 else rows.coalesce(1)
        parts = warehouse.write_parts(table, rows.sortWithinPartitions(key), run_id, label="merged")
        try:
            warehouse.exchange_parts(table, small, parts)
        except TableChanged:
            continue
        return parts


def link_report(warehouse: Warehouse, links: Sequence[Link]) -> DataFrame:
    """Per link: rows resolved (positive), unresolved (0) and missing (NULL)."""
    from starloom.operators.links import link_counts

    now = warehouse.snapshot()
    frames = [link_counts(now.read(l.table), l) for l in links]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unresolved_rows(warehouse: Warehouse, links: Sequence[Link]) -> DataFrame:
    """Every fact row whose link found no dimension row, with its business key."""
    frames, now = [], warehouse.snapshot()
    for l in links:
        df = now.read(l.table)
        frames.append(
            df.where(F.col(f"`{l.surrogate_column}`") == 0).select(
                F.lit(l.table).alias("table_name"),
                F.col(f"`{df.columns[0]}`").cast("long").alias("row_key"),
                F.lit(l.column).alias("column_name"),
                F.col(f"`{l.column}`").cast("long").alias("business_value"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
