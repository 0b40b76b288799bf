"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbridge.session import new_run_dir, shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    A lost executor then recomputes from durable files, and several later uses
    read the same rows.
    """
    context = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``keys`` so that no group is cut between two of them.

    Holds back one group at most, so memory is bounded by a frame and the
    largest group.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        same = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        first = len(frame) - int(np.argmin(same[::-1])) if not same.all() else 0
        if first:
            yield pd.concat([*held, frame.iloc[:first]], ignore_index=True)
            held = [frame.iloc[first:]]
        elif held and (held[-1][keys].iloc[-1] != frame[keys].iloc[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = [frame]
        else:
            held.append(frame)
    if held:
        yield pd.concat(held, ignore_index=True)


def group_starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Positions where a new group begins in a frame sorted by ``keys``."""
    new = np.ones(len(frame), dtype=bool)
    new[1:] = False
    for key in keys:
        values = frame[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and read it back.

    Like :func:`cut`, for tables that are large: columns take less room than rows.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The ``rows`` rows of ``df`` whose ``key`` has the least hash; ties go by all columns.

    The last hash that belongs to them is found on hashes alone, so that few
    other rows are sorted with all their columns.
    """
    rank = F.xxhash64(key)
    last = df.select(rank.alias("rank")).orderBy("rank").limit(rows).agg(F.max("rank")).first()[0]
    return df.where(rank <= F.lit(last)).orderBy(rank, *df.columns).limit(rows)
