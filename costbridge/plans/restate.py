"""Restatement job: merge late invoices, rebuild, publish to a new location.

The merged cost table is written first and read back, so the rebuilt
reports read a stable table (and a lost executor recomputes from it, not
from the whole lineage); inputs are never overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from costbridge.operators import quality, restatement
from costbridge.plans.review import Review
from costbridge.sources.accept import Loaded, load_late_costs
from costbridge.sources.buckets import write_bucketed


@dataclass
class Restatement:
    """The review before late invoices, and the same review on merged costs."""

    before: Review
    late: Loaded

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Restatement":
        return cls(Review.load(spark, folder), load_late_costs(spark, folder))

    @cached_property
    def merged_costs(self) -> DataFrame:
        return restatement.upsert_late_costs(self.before.costs, self.late.accepted)

    @cached_property
    def rebuilt(self) -> Review:
        """The review built anew on the merged costs."""
        return self.before.with_costs(self.merged_costs)

    @cached_property
    def after(self) -> Review:
        """The same review, its sums derived from the original sums and the late
        invoices alone. It pays where the original sums are needed as well."""
        sums = restatement.restated_sums(self.before.sums, self.before.shipments,
                                         self.before.costs, self.late.accepted)
        return self.before.with_costs(self.merged_costs, sums)

    @cached_property
    def weeks(self) -> DataFrame:
        return restatement.affected_weeks(self.before.shipments, self.late.accepted)

    def restated_bridge(self) -> DataFrame:
        return restatement.restated_bridge(self.rebuilt.bridge, self.weeks)

    def impact(self) -> DataFrame:
        return restatement.restatement_impact(self.before.bridge, self.after.bridge)

    def still_missing(self) -> DataFrame:
        return quality.missing_cost_records(self.before.shipments, self.merged_costs)


def write_merged_costs(spark: SparkSession, restated: Restatement, out_dir: str) -> DataFrame:
    """Write the merged cost table below ``out_dir``, in buckets by shipment, and return it read back."""
    return write_bucketed(restated.merged_costs, f"{out_dir.rstrip('/')}/merged_costs")


def publish_restatement(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Merge late invoices, rebuild the weekly summary and top drivers in full
    on the merged costs, and write them with the restated bridge of the
    affected weeks below ``out_dir`` (a new folder). Returns that bridge.
    Each report joins shipments and costs by their buckets, without a shuffle."""
    restated = Restatement.load(spark, folder)
    base = out_dir.rstrip("/")
    restated.merged_costs = write_merged_costs(spark, restated, out_dir)
    restated.before.shipments = write_bucketed(restated.before.shipments, f"{base}/shipments")
    restated.rebuilt.weekly.write.mode("errorifexists").parquet(f"{base}/weekly_wbr_summary")
    restated.rebuilt.top_drivers.write.mode("errorifexists").parquet(f"{base}/top_variance_drivers")
    restated.restated_bridge().write.mode("errorifexists").parquet(f"{base}/restated_bridge")
    return spark.read.parquet(f"{base}/restated_bridge")
