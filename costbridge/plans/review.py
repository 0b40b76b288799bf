"""The chain of review relations, built lazily from accepted inputs.

A :class:`Review` holds the accepted shipments, invoices and plan and
exposes every derived relation as a lazy DataFrame. Nothing runs until an
action; Catalyst sees each report's whole lineage, so filters and column
pruning reach the scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from costbridge.operators import reports
from costbridge.sources.accept import (Loaded, load_actual_costs, load_shipments,
                                       load_weekly_plan)


@dataclass
class Review:
    """Accepted inputs of one review and the relations derived from them."""

    shipments: DataFrame
    costs: DataFrame
    plan: DataFrame
    loads: dict[str, Loaded] = field(default_factory=dict, repr=False)
    given_sums: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def from_loads(cls, shipments: Loaded, costs: Loaded, plan: Loaded) -> "Review":
        return cls(shipments.accepted, costs.accepted, plan.accepted,
                   {"shipments": shipments, "actual_costs": costs, "weekly_plan": plan})

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "Review":
        """Load and accept the three inputs found in ``folder``."""
        return cls.from_loads(load_shipments(spark, folder, fmt),
                              load_actual_costs(spark, folder, fmt),
                              load_weekly_plan(spark, folder, fmt))

    def with_costs(self, costs: DataFrame, sums: DataFrame | None = None) -> "Review":
        """The same review over another cost table (e.g. after late invoices);
        ``sums``, when given, are its lane-week sums already derived."""
        return Review(self.shipments, costs, self.plan, self.loads, sums)

    @cached_property
    def detail(self) -> DataFrame:
        return reports.shipment_cost_detail(self.shipments, self.costs)

    @cached_property
    def sums(self) -> DataFrame:
        """Additive lane-week sums of the detail (or the ones given)."""
        if self.given_sums is not None:
            return self.given_sums
        return reports.lane_week_sums(self.detail)

    @cached_property
    def actuals(self) -> DataFrame:
        return reports.actuals_from_sums(self.sums)

    @cached_property
    def plan_actual(self) -> DataFrame:
        return reports.lane_week_plan_actual(self.plan, self.actuals)

    @cached_property
    def weekly(self) -> DataFrame:
        return reports.weekly_wbr_summary(self.plan_actual)

    @cached_property
    def bridge(self) -> DataFrame:
        return reports.variance_bridge(self.plan_actual)

    @cached_property
    def drivers(self) -> DataFrame:
        return reports.classify_drivers(self.bridge)

    @cached_property
    def top_drivers(self) -> DataFrame:
        return reports.top_variance_drivers(self.drivers)
