"""Walking through Arrow batches inside a task, in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stageflow.llm.tables import sanitize_text


def apply_text_udf(
    prepare: Callable[[], Callable[[str], object]],
    returns: DataType,
    text: str | Column = "text",
) -> Column:
    """The value of a function for every whole text. Each task calls ``prepare`` once to build the function."""
    arrow_type = to_arrow_type(returns)

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for texts in batches:
            yield pa.array([function(value.as_py()) for value in texts], arrow_type)

    return apply(sanitize_text(text))


def iter_key_slices(*keys: np.ndarray) -> Iterator[slice]:
    """The stretches of rows over which none of the keys changes."""
    changes = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *changes.tolist(), len(keys[0])])
        if start < end
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose ``text`` exceeds ``limit`` bytes by no more than one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        yield from (batch[run] for run in iter_key_slices(ends // limit))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
