"""Adds computed columns to a table of texts, one bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

from hirescope.llm.wordspans import slices


def annotate(docs: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]],
             fields: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the columns ``fields`` (a DDL list), which ``compute`` returns for
    each slice of rows. A column of ``docs`` with one of their names, whatever its
    case, is replaced; columns in ``drop`` are left out."""
    added = _parse_datatype_string(fields)
    gone = {name.lower() for name in [*added.names, *drop]}
    kept = [f for f in docs.schema.fields if f.name.lower() not in gone]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = [batch.column(f.name) for f in kept]
            yield pa.record_batch(columns + compute(batch), [*(f.name for f in kept), *added.names])

    return docs.mapInArrow(run, StructType(kept + added.fields))
