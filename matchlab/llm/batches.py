"""Column-wise Python steps over Arrow batches, a few megabytes at a time."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20

#: Values that one call of a column's function gets.  What it computes may take many times their size.
COMPUTED_BYTES = 1 << 20


def release_memory() -> None:
    """Give free memory back to the system.  Workers live on between tasks, and several share a machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the values of ``column`` add up to about ``size`` bytes in each piece.

    A longer value forms a piece of its own, so memory follows the longest value, not the batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        piece = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
    release_memory()


def pieces(text: bytes, separators: re.Pattern[bytes], size: int = 1 << 20) -> Iterator[bytes]:
    """Cut a text before the first separator that follows ``size`` bytes, again and again.

    So the lists of words that a step builds stay short for texts of any length.
    """
    start = 0
    while len(text) - start > size:
        found = separators.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:] if start else text


def with_python_column(df: DataFrame, column: str, name: str, data_type,
                       build: Callable[[], Callable[[list], list | pa.Array]]) -> DataFrame:
    """Append column ``name``, computed from whole values of the text or binary column ``column``.

    ``build`` runs once in each task and returns the function that maps a list of values to the
    list of results.  An existing column of that name is replaced.
    """
    if name.lower() != column.lower():
        df = df.drop(name)
    schema = StructType([*df.schema.fields, StructField(name, data_type)])

    def run(batches):
        compute = build()
        for part in slices(batches, column, COMPUTED_BYTES):
            values = part.column(part.schema.get_field_index(column)).to_pylist()
            result = compute(values)
            if not isinstance(result, pa.Array):
                result = pa.array(result, pa.binary() if data_type.typeName() == "binary" else None)
            yield pa.RecordBatch.from_arrays([*part.columns, result], [*part.schema.names, name])

    return df.mapInArrow(run, schema)
