"""Tables in buckets by shipment, which join without a shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_bucketed(rows: DataFrame, path: str, key: str = "shipment_id") -> DataFrame:
    """Write ``rows`` to the new folder ``path`` in buckets by ``key``, and read them back.

    Tables written so in one session have equally many buckets, sorted by key: Spark
    joins them on it bucket by bucket. The number of buckets is that of the session's shuffle
    partitions, so rows that come from a shuffle on the key are written as they lie. The
    catalogue holds the table under a name of its own; its files are plain Parquet.
    """
    spark = rows.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    (rows.write.format("parquet").bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return spark.table(name)
