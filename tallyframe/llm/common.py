"""What the corpus operators share: saved intermediate tables and bounded slices of text."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyframe.session import checkpoint_folder, saved

__all__ = ["checkpoint_folder", "saved", "stored", "text_slices"]

# Python works on at most this many bytes of text at once, however large the
# Arrow batches are that Spark hands over; one longer text is a slice by itself.
SLICE_BYTES = 8 << 20


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the checkpoint folder. Readers take the columns they need, and Spark knows its size."""
    folder = f"{checkpoint_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds ``most`` bytes or less."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = size = 0
        for row, length in enumerate(lengths):
            if size and size + length > most:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)
