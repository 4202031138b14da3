"""Adding computed columns to the rows of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast.session import ship_package


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name1``, ``name2``, ... that ``df`` has no column for."""
    taken, found, n = {c.lower() for c in df.columns}, name, 0
    while found.lower() in taken:
        n += 1
        found = f"{name}{n}"
    return found


def packed_rows(df: DataFrame) -> Column:
    """All columns as one struct called ``row``, so that added columns cannot clash with them; ``row.*`` unpacks it."""
    return F.struct(*[F.col(quoted(c)) for c in df.columns]).alias("row")


def add_results(docs: DataFrame, text_col: str, name: str, fields: dict[str, T.DataType],
                compute: Callable[[pa.Array], list[pa.Array]], keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``name`` that ``compute`` makes from the texts of each batch.

    ``compute`` returns one array per field, in order.  A column already called
    ``name`` is replaced; all other columns pass through, except the text when
    ``keep_text`` is false.
    """
    ship_package(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name.lower() != name.lower() and (keep_text or f.name != text_col)]
    sent = [F.col(quoted(f.name)).alias(f"c{i}") for i, f in enumerate(kept)]
    inner = [f"c{i}" for i in range(len(kept))]
    schema = T.StructType([T.StructField(c, f.dataType) for c, f in zip(inner, kept, strict=True)]
                          + [T.StructField(f"r{i}", t) for i, t in enumerate(fields.values())])
    names = schema.names
    at = [f.name for f in kept].index(text_col) if keep_text else len(kept)
    if not keep_text:
        sent.append(F.col(quoted(text_col)).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(inner))] + compute(batch.column(at)), names=names)
            # Texts may be long, so a batch's memory is given back before the next one is read.
            del batch
            pa.default_memory_pool().release_unused()

    out = docs.select(*sent).mapInArrow(run, schema)
    result = F.struct(*[F.col(f"r{i}").alias(k) for i, k in enumerate(fields)]).alias(name)
    return out.select(*[F.col(c).alias(f.name) for c, f in zip(inner, kept, strict=True)], result)
