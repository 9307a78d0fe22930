"""Columns computed in Python tasks, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def append_columns(
    df: DataFrame, outputs: T.StructType, compute: Callable[[pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """`df` with the `outputs` columns that `compute` makes from each Arrow batch.

    Memory is bounded by one batch. A column of `df` that has the name of an output, in
    any case, is replaced.
    """
    made = {f.name.lower() for f in outputs}
    kept = [f for f in df.schema if f.name.lower() not in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(f.name) for f in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + outputs.names)

    return df.mapInArrow(run, T.StructType(kept + outputs.fields))
