"""Running a tokenizer over the whole texts of a table, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PART_BYTES = 2_000_000


class Codec(Protocol):
    """Token ids are packed as little-endian unsigned 32-bit integers."""

    def encode(self, texts: list[str]) -> list[bytes]: ...

    def decode(self, ids: bytes) -> bytes: ...


def parts(batch: pa.RecordBatch, column: str, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut between rows wherever ``column`` has grown by ``size`` bytes; a longer text stays whole."""
    grown = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(grown[1:] != grown[:-1]) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_ids(docs: DataFrame, keep: list[str], make: Callable[[], Codec], decoded: bool = False) -> DataFrame:
    """Columns ``keep`` of ``docs``, the token ids of the whole ``text``, and what these decode to.

    The last column is ``exact``, whether the ids decode to the very bytes of the text, or with
    ``decoded`` those bytes themselves. A null text counts as empty; repeated rows stay. ``make``
    gives a worker its codec, which it should keep for its next call.
    """
    last = T.StructField("decoded", T.BinaryType()) if decoded else T.StructField("exact", T.BooleanType())
    schema = T.StructType([*(docs.schema[name] for name in keep), T.StructField("ids", T.BinaryType()), last])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = make()
        for batch in batches:
            for part in parts(batch, "text"):
                texts = [text or "" for text in part["text"].to_pylist()]
                ids = codec.encode(texts)
                if decoded:
                    result = pa.array(map(codec.decode, ids), pa.binary())
                else:
                    result = pa.array([codec.decode(x) == text.encode() for x, text in zip(ids, texts)], pa.bool_())
                columns = [*(part[name] for name in keep), pa.array(ids, pa.binary()), result]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(*keep, "text").mapInArrow(code, schema)
