"""Ordered, stateful scans for recurrences that no window frame can express.

Some quantities feed back non-linearly into the next step (the mold index,
the slew-limited fan rate, gas fallbacks).  They are sequential per site by
definition.  ``scan_in_order`` hash-partitions by the key, sorts within
partitions (an external, spillable sort) and streams each partition through
a Python step function in Arrow batches, carrying only the small per-key
state.  No group is ever materialised in memory, and the step sees only the
columns it needs.  Per-key seeds (from an earlier run) are unioned in as
marker rows that sort first, so an incremental run resumes exactly where the
previous one stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED_FLAG = "__seed_row"


def ship_package() -> None:
    """Pickle this package's functions by value, so Python tasks need no install of it."""
    import roostlake
    cloudpickle.register_pickle_by_value(roostlake)


def scan_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  init: Callable[[Any], Any],
                  step: Callable[[Any, Any], tuple[Any, tuple | None]],
                  out_schema: T.StructType | str,
                  seeds: DataFrame | None = None,
                  num_partitions: int | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Run ``step`` over each key's rows in ``order``.

    ``init(seed_row_or_None)`` builds a key's starting state;
    ``step(state, row) -> (state, output_tuple_or_None)`` consumes one row
    (a namedtuple of the input columns) and emits at most one output tuple in
    ``out_schema`` order.  Input columns named in ``keep`` come first in the
    result, unchanged; they are copied by batch and not row by row.
    """
    ship_package()
    keys = list(keys)
    data = df.withColumn(SEED_FLAG, F.lit(1))
    if seeds is not None:
        data = data.unionByName(seeds.withColumn(SEED_FLAG, F.lit(0)), allowMissingColumns=True)
    parts = data.repartition(num_partitions, *keys) if num_partitions else data.repartition(*keys)
    ordered = parts.sortWithinPartitions(*keys, SEED_FLAG, *order)
    schema = out_schema if isinstance(out_schema, T.StructType) else T._parse_datatype_string(out_schema)
    names = [f.name for f in schema.fields]
    keep = list(keep)
    schema = T.StructType([df.schema[c] for c in keep] + schema.fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        state = None
        for pdf in batches:
            out, places = [], []
            key_idx = [pdf.columns.get_loc(k) for k in keys]
            seed_idx = pdf.columns.get_loc(SEED_FLAG)
            for place, row in enumerate(pdf.itertuples(index=False, name="Row")):
                key = tuple(row[i] for i in key_idx)
                if row[seed_idx] == 0:
                    current, state = key, init(row)
                    continue
                if key != current:
                    current, state = key, init(None)
                state, result = step(state, row)
                if result is not None:
                    out.append(result)
                    places.append(place)
            made = pd.DataFrame(out, columns=names)
            yield pd.concat([pdf[keep].iloc[places].reset_index(drop=True), made], axis=1) if keep else made

    return ordered.mapInPandas(run, schema)
