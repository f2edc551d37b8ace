"""Sorted arrays below a shared folder that workers map into memory, sharded by the leading bits of their 64-bit keys."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import mounted_folder, save_arrays


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(48)) * np.uint64(shards)) >> np.uint64(16)


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the runs of equal values."""
    begin = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return begin, np.diff(np.append(begin, len(values)))


def save_table(table: DataFrame, key: str, value: str) -> tuple[str, int]:
    """Write a table of distinct keys and positive numbers as sorted arrays; returns their folder and the number of shards."""
    spark = table.sparkSession
    folder, shards = mounted_folder(spark, key), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def save(rows: pa.Table) -> pa.Table:
        keys, values = rows.column(key).to_numpy().view(np.uint64), rows.column(value).to_numpy()
        order = np.argsort(keys)
        save_arrays(folder, int(shard_of(keys[:1], shards)[0]), **{key: keys[order], value: values[order]})
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    shard = F.shiftright(F.shiftrightunsigned(key, 48) * shards, 16)
    table.select(key, value, shard.alias("shard")).groupBy("shard").applyInArrow(save, "n long").agg(F.sum("n")).collect()
    return folder, shards


@cache
def _mapped(folder: str, name: str, shards: int) -> list[np.ndarray]:
    """The shards' arrays, mapped into memory; a shard without a file is empty."""
    paths = [os.path.join(folder, f"{name}-{i:06d}.npy") for i in range(shards)]
    return [np.load(p, mmap_mode="r") if os.path.exists(p) else None for p in paths]


def look_up(folder: str, shards: int, keys: np.ndarray, name: str, *values: str) -> list[np.ndarray]:
    """The values stored for sorted distinct keys; 0 where a key is unknown."""
    out = [np.zeros(len(keys), np.float64) for _ in values]
    stored, columns = _mapped(folder, name, shards), [_mapped(folder, v, shards) for v in values]
    for a, n in zip(*runs_of(shard := shard_of(keys, shards))) if len(keys) else ():
        have = stored[int(shard[a])]
        if have is not None:
            at = np.minimum(np.searchsorted(have, keys[a:a + n]), len(have) - 1)
            known = have[at] == keys[a:a + n]
            for o, column in zip(out, columns):
                o[a:a + n][known] = column[int(shard[a])][at[known]]
    return out
