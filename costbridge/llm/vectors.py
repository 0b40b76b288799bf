"""Near-duplicate embeddings by an exact range join around pivots.

Unit vectors within cosine ``least`` lie within a fixed Euclidean distance.
Every vector has a home cell, that of its nearest pivot, and also visits the
cells whose members it could reach by the triangle inequality. Each cell is
then joined on its own, members against visitors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from costbridge.llm.common import cut, forest
from costbridge.llm.components import connected_components

PIVOTS = 16
# Rows of a cell that a task compares at a time with as many visitors.
CELL_ROWS = 2048


def unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None unless it has finite, non-zero length."""
    if vector is None or any(x is None for x in vector):
        return None
    values = np.asarray(vector, dtype=np.float64)
    largest = np.abs(values).max(initial=0.0)
    if not 0 < largest < np.inf:
        return None
    values = values / largest  # keeps the squares of extreme components in range
    return values / np.sqrt(values @ values)


@F.pandas_udf(StructType([StructField("key", BinaryType()), StructField("unit", BinaryType())]))
def _prepared(vectors: pd.Series) -> pd.DataFrame:
    rows = []
    for vector in vectors:
        values = unit(vector)
        raw = None if values is None else (values + 0.0).tobytes()
        rows.append((raw and hashlib.md5(raw).digest(), raw))
    return pd.DataFrame(rows, columns=["key", "unit"])


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", least: float = 0.98) -> DataFrame:
    """(id, n_links, component) of every row.

    Vectors link if their labels are equal and their cosine is at least
    ``least``. ``n_links`` counts a row's direct links, ``component`` is the
    smallest id reachable. Vectors that are null, zero, or hold a null or
    non-finite component, and those without a label, link with nothing; so do
    vectors of different lengths. Vectors of equal direction are compared as one.
    Other columns are not read; an empty table gives no rows.
    """
    rows = cut(vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                              F.size(vector_col).alias("length"), _prepared(vector_col).alias("v"))
               .select("id", F.when(F.col("v.key").isNotNull(), F.col("label")).alias("label"),
                       "length", "v.key", "v.unit"))
    kind = ["label", "length", "key"]
    distinct = cut(rows.where("label is not null").groupBy(*kind)
                   .agg(F.min("id").alias("rep"), F.count("*").alias("n"), F.first("unit").alias("unit")))
    met = cut(_met(distinct, np.sqrt(max(0.0, 2 - 2 * least)), least))
    direct = met.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    groups = connected_components(met.select("a", "b"))
    known = (distinct.join(direct, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
             .select(*kind, (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "rep").alias("component")))
    return rows.join(known, kind, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").cast("long").alias("component"))


def _met(distinct: DataFrame, radius: float, least: float) -> DataFrame:
    """(a, b, links): vectors linked to ``a`` within one task, and a link that joins its group."""
    picked = [np.frombuffer(r.unit) for r in distinct.orderBy(F.xxhash64("rep"), "rep")
              .select("unit").limit(PIVOTS).collect()]
    cells = "label int, length int, rep long, n long, unit binary, cell int, home boolean"

    def dealt(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, same in frame.groupby("length"):
                pivots = np.array([p for p in picked if len(p) == length] or [np.eye(1, length)[0]])
                row, cell, home = visits(np.frombuffer(b"".join(same.unit)).reshape(-1, length),
                                         pivots, radius)
                yield same.iloc[row].assign(cell=cell.astype("int32"), home=home)

    dealt_out = cut(distinct.select(F.col("label").cast("int"), "length", "rep", "n", "unit")
                    .mapInPandas(dealt, cells))
    cell = ["label", "length", "cell"]
    parts = dealt_out.groupBy(*cell).agg(
        F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    rows = dealt_out.join(parts, cell).withColumn("part", part)
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = [*cell, "rep", "n", "unit"]
    members = rows.where("home").select(*columns, F.col("part").alias("x"), every.alias("y"), F.lit(True).alias("home"))
    guests = rows.select(*columns, every.alias("x"), F.col("part").alias("y"), F.lit(False).alias("home"))

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("home", ascending=False)
        units = np.frombuffer(b"".join(frame.unit)).reshape(len(frame), -1)
        a, b, links = linked(units, frame.n.to_numpy(), int(frame.home.sum()), least)
        rep = frame.rep.to_numpy()
        links[:int(frame.home.sum())] -= np.isin(rep, rep[~frame.home.to_numpy()])[
            :int(frame.home.sum())] * frame.n.to_numpy()[:int(frame.home.sum())]
        return pd.DataFrame({"a": rep[a], "b": rep[b], "links": links})

    return members.unionByName(guests).groupBy(*cell, "x", "y").applyInPandas(
        compared, "a long, b long, links long")


def visits(units: np.ndarray, pivots: np.ndarray,
           radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, whether it is the row's home) for every cell that a row visits.

    A vector within ``radius`` of a member of another cell is at most two radii
    farther from that cell's pivot than from its own, and within one radius of
    the plane halfway between the pivots.
    """
    apart = np.sqrt(np.maximum(0, 2 - 2 * units @ pivots.T))
    home = apart.argmin(axis=1)
    own = apart[np.arange(len(units)), home][:, None]
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    near = (apart <= own + 2 * radius + 1e-6) & (apart ** 2 - own ** 2 <= 2 * between * radius + 1e-6)
    near[np.arange(len(units)), home] = True
    row, cell = np.nonzero(near)
    return row, cell, home[row] == cell


def linked(units: np.ndarray, weights: np.ndarray, members: int,
           least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of the first ``members`` rows with the others.

    Returns every row, a row of the smallest index that it reaches, and the
    weight of the others linked to it.
    """
    n = len(units)
    label, links = np.arange(n), np.zeros(n, dtype=np.int64)
    for at in range(0, members, 256):
        near = units[at:min(at + 256, members)] @ units[members:].T >= least
        links[at:at + len(near)] = near @ weights[members:]
        a, b = np.nonzero(near)
        label = forest(n, np.concatenate([a + at, np.arange(n)]), np.concatenate([b + members, label]))
    return np.arange(n), label, links
