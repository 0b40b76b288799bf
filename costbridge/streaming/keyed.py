"""Tables that hold one row per shipment and take in batch after batch.

Rows lie in parts by a hash of shipment_id. A batch appends the shipments that are
new and rewrites only the parts in which a better row takes another's place; no
other part is read or written. Each row carries its rank: of two rows of a
shipment the one with the lesser rank stands, so taking in the same rows again
changes nothing, whatever a failed attempt left behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from costbridge.sources.tables import COMPACT

KEY, PART, RANK = "shipment_id", "part", "rank"
RANK_TYPE = StructType([StructField("origin", IntegerType()), StructField("time", LongType()),
                        StructField("number", LongType())])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` came to its end."""
    return exists(spark, f"{path}/_SUCCESS")


def replace_parts(rows: DataFrame, path: str, by: str) -> None:
    """Write ``rows`` in place of the parts of the table at ``path`` that they belong to."""
    (rows.repartition(by).write.mode("overwrite").options(**COMPACT).option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path`` with the columns ``schema``, in ``parts`` parts.

    The number of parts is fixed when the table is created. A part is what a single
    better row rewrites, so tables of many TB want thousands.
    """

    spark: SparkSession
    path: str
    schema: StructType
    parts: int = 16

    def _stored(self) -> DataFrame:
        columns = [*self.schema.fields, StructField(RANK, RANK_TYPE), StructField(PART, IntegerType())]
        return self.spark.read.schema(StructType(columns)).parquet(self.path)

    def _part(self) -> Column:
        return F.pmod(F.hash(KEY), F.lit(self.parts)).cast("int").alias(PART)

    def create(self, rows: DataFrame) -> None:
        """Start the table with ``rows``, ranked and one per shipment, unless it is there."""
        if not complete(self.spark, self.path):
            (rows.select("*", self._part()).repartition(PART)
             .write.mode("overwrite").options(**COMPACT).partitionBy(PART).parquet(self.path))

    def rows(self) -> DataFrame:
        """One row per shipment."""
        return self._stored().select(*self.schema.names)

    def of(self, keys: DataFrame) -> DataFrame:
        """The ranked rows of the shipments in ``keys``; reads no part without one."""
        touched = [r[0] for r in keys.select(self._part()).distinct().collect()]
        return self._stored().where(F.col(PART).isin(touched)).drop(PART).join(keys, KEY, "left_semi")

    def take_in(self, new: DataFrame, better: DataFrame) -> None:
        """Add the ``new`` shipments and put ``better`` rows in the place of others.

        Both hold ranked rows that no longer depend on this table. Those that an
        earlier attempt brought in already are passed over.
        """
        better = better.select("*", self._part())
        touched = [r[0] for r in better.select(PART).distinct().collect()]
        if touched:
            old = self._stored().where(F.col(PART).isin(touched))
            stale = better.join(old.select(KEY, F.col(RANK).alias("known")), KEY).where(F.col(RANK) < F.col("known"))
            replace_parts(old.join(stale, KEY, "left_anti").unionByName(stale.select(better.columns)), self.path, PART)
        new = new.select("*", self._part())
        touched = [r[0] for r in new.select(PART).distinct().collect()]
        if touched:  # listed anew, as parts may have changed
            there = self._stored().where(F.col(PART).isin(touched)).select(KEY)
            # Each task adds a file to the parts it has rows of; a first load isn't shuffled once more for that.
            (new.join(there, KEY, "left_anti")
             .write.mode("append").options(**COMPACT).partitionBy(PART).parquet(self.path))
