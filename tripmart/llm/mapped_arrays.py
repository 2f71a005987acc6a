"""Numpy arrays in a shared folder, written by tasks and memory-mapped by others.

An array appears under its name only when it is complete, so a task that runs again, or
twice at once, does no harm. Arrays in a store that can't be mapped are copied to an
unnamed local file first.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid4().hex}"
    with store.open_output_stream(part) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(array))
    store.move(part, f"{path}/{name}.npy")


def map_array(folder: str, name: str) -> np.ndarray:
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with store.open_input_stream(f"{path}/{name}.npy") as source, tempfile.NamedTemporaryFile() as local:
        shutil.copyfileobj(source, local)
        local.flush()
        return np.load(local.name, mmap_mode="r")


def save_sorted(rows: DataFrame, folder: str, name: str, part_rows: int) -> int:
    """Stores integer columns, sorted by the first, which is taken as unsigned and has no value twice.

    Rows are dealt to parts of about `part_rows` by their keys. Gives the number of parts, 0 without rows.
    """
    key, *others = rows.columns
    parts = -(-rows.count() // part_rows)

    def stored(table: pa.Table) -> pa.Table:
        keys = table.column(key).to_numpy().view(np.uint64)
        order, part = np.argsort(keys), int(keys[0] % np.uint64(parts))
        for column in others:
            save_array(folder, f"{name}-{column}-{part}", table.column(column).to_numpy()[order])
        save_array(folder, f"{name}-{part}", keys[order])
        return pa.table({"n": [len(keys)]})

    if parts:
        # The remainder of the key as an unsigned number.
        part = F.pmod(F.pmod(F.col(key), F.lit(parts)) + F.when(F.col(key) < 0, F.lit((1 << 64) % parts)).otherwise(0), F.lit(parts))
        rows.withColumn("_part", part).groupBy("_part").applyInArrow(stored, "n bigint").agg(F.sum("n")).first()
    return parts


class SortedParts:
    """Looks keys up in what `save_sorted` has stored."""

    def __init__(self, folder: str, name: str, parts: int, columns: tuple[str, ...] = ()):
        self.parts = []
        for part in range(parts):
            try:
                self.parts.append([map_array(folder, f"{x}-{part}") for x in (name, *(f"{name}-{c}" for c in columns))])
            except FileNotFoundError:
                # No key belongs to this part.
                self.parts.append([np.zeros(0, np.uint64)])

    def rows(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each part, which of the keys it has, and their values of each column."""
        part = keys % np.uint64(max(len(self.parts), 1))
        for k, (known, *columns) in enumerate(self.parts):
            if len(known):
                asked = np.flatnonzero(part == k)
                at = np.minimum(np.searchsorted(known, keys[asked]), len(known) - 1)
                hit = known[at] == keys[asked]
                yield asked[hit], [c[at[hit]] for c in columns]
