"""Arrow batch slicing that limits task memory usage regardless of Spark's batch size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareledger.llm.hashing import mark_run_starts


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with about ``size`` bytes or list elements in ``column``.

    Python workers are reused, so unused Arrow memory is released after each slice.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        slice_ids = np.cumsum(length_fn(batch[column]).fill_null(0)) // size
        starts = np.flatnonzero(mark_run_starts(slice_ids))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:stop]
            pa.default_memory_pool().release_unused()
