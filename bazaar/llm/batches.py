"""Arrow helpers shared by the operators that work on batches of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20


def cut(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the sizes of a slice's rows add up to about ``limit``; a larger row is a slice of its own."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut into slices of about ``limit`` bytes of text."""
    for batch in batches:
        yield from cut(batch, pc.binary_length(batch[text]), limit)


def add_columns(
    df: DataFrame,
    text: str,
    added: StructType,
    make: Callable[[pa.Array], list[pa.Array]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns that ``make`` computes from slices of the text column (null texts come as empty).

    Every input column passes through, except one named like an added column, which is replaced.
    """
    taken = {name.lower() for name in added.names}
    passed = [field for field in df.schema if field.name.lower() not in taken]
    names = [field.name for field in passed]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text, limit):
            columns = [part[name] for name in names] + make(pc.fill_null(part[text], ""))
            yield pa.RecordBatch.from_arrays(columns, names=names + added.names)

    return df.mapInArrow(run, StructType(passed + added.fields))


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words (runs without ASCII white space) as codes into a dictionary, and where each text's words start."""
    lists = pc.ascii_split_whitespace(texts)
    values = lists.flatten()
    real = pc.greater(pc.binary_length(values), 0)
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(False))])
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(False))])
    coded = values.filter(real).dictionary_encode()
    return coded.indices.to_numpy(False), coded.dictionary, kept[starts]


def sums_between(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each start to the next, 0 for an empty stretch."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]
