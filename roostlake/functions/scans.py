"""Ordered scans over a site's history, split into time chunks.

A window partitioned by ``site_id`` alone sends a site's whole history to one
task; one busy site would then run in a single task.  These helpers split
every key into chunks (normally one per day), scan each chunk with a window
partitioned by ``(key, chunk)``, summarise each chunk into one row, carry the
summaries across chunks with a window over the (small) summary table, and
join the carry back on ``(key, chunk)``.  The big side keeps the partitioning
of its window, so the join does not shuffle it again.

The chunk column must be monotone in the ordering (for example the date of
the leading timestamp), so that earlier chunks hold only earlier rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_U = Window.unboundedPreceding


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def carry_last(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str],
               values: dict[str, Column], include_current: bool = True) -> DataFrame:
    """Add, per name in ``values``, the last non-null value of its expression.

    The last value is taken over the rows of the same ``keys`` in ``order``,
    up to and including the current row (or strictly before it when
    ``include_current`` is false).  Struct values carry several fields at
    once; a never-null struct turns this into "the previous row".
    """
    tmp = {name: f"__v_{name}" for name in values}
    staged = df.withColumns({tmp[n]: expr for n, expr in values.items()})
    order_cols = _cols(order)
    end = 0 if include_current else -1
    local_w = Window.partitionBy(*keys, chunk).orderBy(*order_cols).rowsBetween(_U, end)
    staged = staged.withColumns({
        f"__l_{n}": F.last(tmp[n], ignorenulls=True).over(local_w) for n in values
    })
    order_key = F.struct(*order_cols)
    summary = staged.groupBy(*keys, chunk).agg(*[
        F.max_by(F.col(tmp[n]), F.when(F.col(tmp[n]).isNotNull(), order_key)).alias(f"__s_{n}")
        for n in values
    ])
    prev_w = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(_U, -1)
    summary = summary.select(*keys, chunk, *[
        F.last(f"__s_{n}", ignorenulls=True).over(prev_w).alias(f"__p_{n}") for n in values
    ])
    out = staged.join(summary, on=[*keys, chunk], how="left")
    out = out.withColumns({n: F.coalesce(F.col(f"__l_{n}"), F.col(f"__p_{n}")) for n in values})
    return out.drop(*tmp.values(), *[f"__l_{n}" for n in values], *[f"__p_{n}" for n in values])


def previous_row(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str],
                 name: str, fields: Sequence[str]) -> DataFrame:
    """Add ``name``: a struct of ``fields`` of the previous row (NULL on a key's first row)."""
    return carry_last(df, keys, chunk, order, {name: F.struct(*[F.col(f) for f in fields])},
                      include_current=False)


def day_chunk(ts: str | Column) -> Column:
    """The default chunk: the calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)
