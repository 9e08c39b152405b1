"""Rows kept whole beside an operator's own columns; Arrow batches made from rows and regrouped by key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one column ``doc``, so that no name in it can clash with a working column.

    ``select("doc.*")`` gives the rows back.
    """
    return docs.select(F.struct("*").alias("doc"))


def same_document(doc_id: str, copy: str) -> Column:
    """Whether ``doc`` has the id and the hash of the text in two columns; null ids and null texts are equal."""
    return F.col("doc.doc_id").eqNullSafe(F.col(doc_id)) & (text_key(F.col("doc.text")) == F.col(copy))


def text_key(text: Column) -> Column:
    """A hash of a text, where null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def arrow_rows(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """``rows`` as one batch of ``schema``; no rows give an empty batch."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def whole_groups(batches: Iterable[pa.RecordBatch], n_keys: int, at_least: int) -> Iterator[pa.Table]:
    """Batches sorted by their first ``n_keys`` columns, put together to tables that split no key.

    A table has ``at_least`` rows (but for the last one) and seldom many more,
    unless one key does.
    """
    held, n, wanted = [], 0, at_least
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < wanted:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = [c.to_numpy() for c in table.columns[:n_keys]]
        changes = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0))
        if len(changes):
            yield table.slice(0, changes[-1] + 1)
            table, wanted = table.slice(changes[-1] + 1), at_least
        else:
            wanted = 2 * n
        held, n = table.to_batches(), table.num_rows
    if n:
        yield pa.Table.from_batches(held).combine_chunks()
