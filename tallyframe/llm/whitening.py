"""Whiten embeddings: project them on their strongest components, each scaled to variance 1.

Executors reduce all vectors to their sums and their covariance, which has the
size of one vector squared whatever the number of vectors. Its leading
eigenvectors are found from that small matrix and applied to every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.feast import largest_eigenpairs

STEPS = 64  # vectors are rounded down to this many steps per unit
OFFSET = 1_000_000
COMPONENTS = 32


def whole_numbers(vectors: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Lengths of all ``vectors`` (-1 for null ones and those with a null or non-finite entry), and by length their entries as whole numbers."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    owners = np.repeat(np.arange(len(lengths)), np.maximum(lengths, 0))
    damaged = np.zeros(len(lengths), dtype=bool)
    damaged[owners[~np.isfinite(entries)]] = True
    whole = np.where(np.isfinite(entries), np.floor(STEPS * np.nan_to_num(entries)), 0).astype(np.int64) + OFFSET
    rows = {int(size): whole[(lengths == size)[owners] & ~damaged[owners]].reshape(-1, size) for size in set(lengths[~damaged]) if size > 0}
    return np.where(damaged | (lengths == 0), -1, lengths), rows


def _summed(rows: DataFrame, per_batch: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]], kind: str) -> dict[int, np.ndarray]:
    """Sums over all batches of the arrays that ``per_batch`` gives under a number; each task sends one row per number."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, values in per_batch(batch):
                sums[number] = sums[number] + values if number in sums else values
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(list(sums.values()))], ["number", "sums"])

    parts = rows.mapInArrow(per_task, f"number long, sums array<{kind}>").select("number", F.posexplode("sums").alias("place", "value"))
    totals = parts.groupBy("number", "place").agg(F.sum("value").alias("total")).toArrow().sort_by([("number", "ascending"), ("place", "ascending")])
    numbers, values = totals["number"].to_numpy(), totals["total"].to_numpy()
    return {int(number): values[numbers == number] for number in np.unique(numbers)}


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector's values on the ``components`` strongest components of all vectors.

    Returns ``id_col``; ``n``, the number of vectors; ``deviation``, the exact
    sum over all entries of (n * entry - sum of the entries there) squared;
    ``whitened``, one value per component, strongest first; ``explained``, each
    component's share of the variance; and ``identity_error``, the largest
    difference between the covariance of all whitened values and the identity.
    Entries count as whole numbers, 64 to the unit.

    Vectors that are null or empty, or hold a null or non-finite entry, are left
    out, and so are those whose length is not the most frequent one. Repeated rows count
    each time. Components without variance are left out, so equal vectors, or
    a single one, have none. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    only = rows.select("vector")

    def sums_by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for size, whole in whole_numbers(batch.column("vector"))[1].items():
            yield size, np.append(whole.sum(axis=0), len(whole))

    by_length = _summed(only, sums_by_length, "long")
    size = max(by_length, key=lambda s: (by_length[s][-1], s), default=0)
    count = int(by_length[size][-1]) if size else 1
    near = [int(total) // count for total in by_length[size][:-1]] if size else []
    left = np.array([int(total) - count * whole for total, whole in zip(by_length.get(size, []), near)], dtype=np.int64)
    near, left_squared = np.array(near, dtype=np.int64), sum(int(r) ** 2 for r in left)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        whole = whole_numbers(batch.column("vector"))[1].get(size, np.zeros((0, size), dtype=np.int64))
        return (whole - near) - left / count

    def products(project: Callable[[np.ndarray], np.ndarray]) -> Callable:
        def per_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            values = project(centred(batch))
            yield 0, np.append((values.T @ values).ravel(), values.sum(axis=0))

        return per_batch

    def covariance(project: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        if not width:
            return np.zeros((0, 0))
        total = _summed(only, products(project), "double")[0] / count
        means = total[width * width :]
        return total[: width * width].reshape(width, width) - np.outer(means, means)

    matrix = covariance(lambda values: values, size)
    strengths, directions = largest_eigenpairs((matrix + matrix.T) / 2, components)
    scaled = directions / np.sqrt(strengths)
    error = float(np.abs(covariance(lambda values: values @ scaled, len(strengths)) - np.eye(len(strengths))).max(initial=0))
    explained = [float(share) for share in strengths / np.trace(matrix)] if len(strengths) else []

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, whole = whole_numbers(batch.column("vector"))
            if size not in whole:
                continue
            apart = whole[size] - near
            squares, leans = (apart * apart).sum(axis=1), (apart * left).sum(axis=1)
            deviations = [count * count * s - 2 * count * b + left_squared for s, b in zip(squares.tolist(), leans.tolist())]
            ids = batch.column("id").filter(pa.array(lengths == size))
            values = (apart - left / count) @ scaled
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(deviations, pa.decimal128(38, 0)), pa.array(list(values), pa.list_(pa.float64()))], ["id", "deviation", "whitened"]
            )

    found = rows.mapInArrow(per_batch, f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return found.select(
        F.col("id").alias(id_col), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        shares.alias("explained"), F.lit(error).alias("identity_error"),
    )
