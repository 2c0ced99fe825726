"""Foreign surrogate keys: resolve ``SK_<column>`` against the newest dimension row.

A foreign surrogate key has three states: NULL (the business key is NULL), 0
(not resolved yet) and a positive key. Resolving touches only the zeros: each
becomes the surrogate key of the newest dimension row (latest ``Timestamp``,
then highest key) with an equal business key, or stays 0. NULLs and positive
keys never change and the row count never changes, so resolving is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import DEFAULT_BROADCAST_ROWS, is_small
from starloom.operators.keys import latest_version
from starloom.session import stored_once

# Keys of a fact that are joined by themselves if its dimension is too large to broadcast.
FREQUENT_KEYS = 100


def _q(name: str, alias: str | None = None) -> Column:
    return F.col(f"{alias}.`{name}`" if alias else f"`{name}`")


@dataclass(frozen=True)
class Link:
    """``table.SK_<column>`` refers to ``foreign_table`` by ``foreign_column``.

    A link naming no foreign table is a self-link; no foreign column means the
    same column name.
    """

    table: str
    column: str
    foreign_table: str | None = None
    foreign_column: str | None = None

    @property
    def target_table(self) -> str:
        return self.foreign_table or self.table

    @property
    def target_column(self) -> str:
        return self.foreign_column or self.column

    @property
    def surrogate_column(self) -> str:
        return f"SK_{self.column}"


def own_surrogate_column(df: DataFrame) -> str:
    """The table's own surrogate key: its first column, named ``SK_...``."""
    first = df.columns[0]
    if not first.startswith("SK_"):
        raise ValueError(f"first column {first!r} is not a surrogate key")
    return first


def resolve_surrogate(
    fact: DataFrame,
    column: str,
    dimension: DataFrame,
    dimension_column: str | None = None,
    *,
    dimension_key: str | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Set ``SK_<column>`` where it is 0 to the newest matching dimension key.

    Plain equality: NULL business keys never match. The dimension is first
    reduced to one row per business key (an aggregate), and one left join reads
    the fact once however many links follow. A reduced dimension proven small
    is broadcast. Otherwise the join shuffles, and rows with frequent keys or none
    are spread over all tasks (see ``_with_large_dimension``).
    """
    dimension_column = dimension_column or column
    dimension_key = dimension_key or own_surrogate_column(dimension)
    sk = f"SK_{column}"
    if sk not in fact.columns:
        raise KeyError(f"{sk} is not a column of the fact table")
    latest = latest_version(dimension, dimension_column, dimension_key).select(
        _q(dimension_column).alias("__sl_dim_key"), _q(dimension_key).alias("__sl_dim_sk")
    )
    if is_small(latest, broadcast_rows):
        joined = fact.alias("__sl_f").join(F.broadcast(latest), _q(column, "__sl_f") == F.col("__sl_dim_key"), "left")
    else:
        joined = _with_large_dimension(fact, column, latest)
    own = _q(sk, "__sl_f")
    resolved = F.when(own == 0, F.coalesce(F.col("__sl_dim_sk"), F.lit(0))).otherwise(own).cast("long")
    return joined.select(*(resolved.alias(c) if c == sk else _q(c, "__sl_f").alias(c) for c in fact.columns))


def _with_large_dimension(fact: DataFrame, column: str, latest: DataFrame) -> DataFrame:
    """``fact``, as ``__sl_f``, with ``__sl_dim_sk`` from a dimension too large to broadcast.

    A sketch finds the most frequent keys of the fact. Their few dimension rows are
    broadcast. In the shuffle for all other keys, rows that are settled by that, or have
    no key, go by a hash of the whole row, so that no task gets more than its share.
    Each task's rows come out in the order of the first column.
    """
    fact = stored_once(fact, "fact")
    top = fact.agg(F.expr(f"approx_top_k(`{column}`, {FREQUENT_KEYS}, {100 * FREQUENT_KEYS})").alias("top"))
    frequent = top.select(F.explode("top.item").alias("__sl_hot")).where("__sl_hot IS NOT NULL")
    known = frequent.join(latest, F.col("__sl_hot") == F.col("__sl_dim_key"), "left").select("__sl_hot", F.col("__sl_dim_sk").alias("__sl_hot_sk"))
    key = _q(column, "__sl_f")
    settled = F.col("__sl_hot").isNotNull() | key.isNull()
    spread = F.when(settled, F.xxhash64(*(_q(c, "__sl_f") for c in fact.columns))).otherwise(F.lit(None).cast("long"))
    marked = fact.alias("__sl_f").join(F.broadcast(known), key == F.col("__sl_hot"), "left")
    same = (key == F.col("__sl_key")) & (F.coalesce(spread, F.lit(0)) == F.col("__sl_spread"))
    others = latest.select(F.col("__sl_dim_key").alias("__sl_key"), F.col("__sl_dim_sk").alias("__sl_other_sk"), F.lit(0).cast("long").alias("__sl_spread"))
    joined = marked.join(others, same, "left").withColumn("__sl_dim_sk", F.coalesce("__sl_hot_sk", "__sl_other_sk"))
    return joined.sortWithinPartitions(_q(fact.columns[0], "__sl_f"))


def resolve_links(
    tables: Mapping[str, DataFrame],
    links: Sequence[Link],
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> dict[str, DataFrame]:
    """Apply ``links`` in order; returns the linked frames by table name.

    Each dimension is taken as it is before any link of this call changes it,
    so a self-link resolves against the table's own rows.
    """
    out = dict(tables)
    for link in links:
        dim = tables[link.target_table]
        out[link.table] = resolve_surrogate(
            out[link.table],
            link.column,
            dim,
            link.target_column,
            broadcast_rows=broadcast_rows,
        )
    return out


def link_counts(df: DataFrame, link: Link) -> DataFrame:
    """One row: rows resolved (positive key), unresolved (0) and missing (NULL)."""
    sk = _q(link.surrogate_column)
    return df.agg(
        F.count_if(sk > 0).alias("resolved"),
        F.count_if(sk == 0).alias("unresolved"),
        F.count_if(sk.isNull()).alias("missing"),
    ).select(
        F.lit(link.table).alias("table_name"),
        F.lit(link.column).alias("column_name"),
        F.lit(link.target_table).alias("foreign_table"),
        "resolved",
        "unresolved",
        "missing",
    )
