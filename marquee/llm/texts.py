"""Computing columns from texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT = "text to read"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def from_texts(documents: DataFrame, keep: Sequence[str | Column], added: T.StructType, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``keep`` and the ``added`` columns that ``compute`` makes of the texts of a batch, in UTF-8.

    Null texts are empty.  Pass ``F.struct("*").alias(...)`` to keep whole rows
    apart from the added names.
    """
    chosen = documents.select(*keep, F.coalesce("text", F.lit("")).alias(_TEXT))
    schema = T.StructType([*chosen.schema.fields[:-1], *added.fields])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[:-1], *compute(batch.columns[-1].cast(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
    return chosen.mapInArrow(rows, schema)
