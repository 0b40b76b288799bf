"""Where a week's extra cost sits, and which causes moved it since the week before."""

from __future__ import annotations

from itertools import combinations, product
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbridge.functions.rounding import exact_ratio, round_money
from costbridge.schemas import LANE_WEEK

SEGMENT = ["region", "lane", "carrier", "ship_mode"]
LANE = ["region", "lane"]


def rate_overruns(detail: DataFrame, plan: DataFrame) -> DataFrame:
    """What each lane, carrier and ship mode cost in a week beyond its units at the planned rate, where above 0."""
    cells = detail.where(F.col("missing_cost_flag") == 0).groupBy("week_start", *SEGMENT).agg(
        F.sum("units").alias("units"), F.sum("total_cost").alias("cost"))
    beyond = ("CAST(cost AS DECIMAL(20,2)) * planned_units"
              " - CAST(units AS DECIMAL(19,0)) * CAST(planned_cost AS DECIMAL(18,2))")
    planned = plan.where(F.col("planned_units") > 0).select(*LANE_WEEK, "planned_units", "planned_cost")
    return (cells.join(planned, LANE_WEEK)
            .select("week_start", *SEGMENT, exact_ratio(beyond, "planned_units", 2, num_scale=2).alias("overrun"))
            .where("overrun > 0"))


def locate_weekly_overrun(overruns: DataFrame, share_pct: int = 10) -> DataFrame:
    """The narrowest combinations of region, lane, carrier and mode with ``share_pct`` of a week's overrun.

    A value that lacks this share on its own is in no such combination. Such
    values are blanked first, which leaves few distinct rows a week (at most
    100 / ``share_pct`` values a column), and only these are combined in all ways.
    """
    week = overruns.groupBy("week_start").agg(F.sum("overrun").alias("total"))
    enough = F.col("overrun") * 100 >= F.col("total") * share_pct
    marked = overruns
    for column in SEGMENT:
        large = (overruns.groupBy("week_start", column).agg(F.sum("overrun").alias("overrun"))
                 .join(week, "week_start").where(enough).select("week_start", column, F.lit(True).alias(f"has_{column}")))
        marked = marked.join(large, ["week_start", column], "left")
    few = marked.groupBy("week_start", *[F.when(F.col(f"has_{c}"), F.col(c)).alias(c) for c in SEGMENT]).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("overrun").alias("overrun"))
    ways = F.explode(F.array(*[F.array(*[F.lit(c in held) for c in SEGMENT])
                               for n in range(1, len(SEGMENT) + 1) for held in combinations(SEGMENT, n)]))
    segments = few.withColumn("held", ways)
    for k, column in enumerate(SEGMENT):
        segments = segments.where(~F.col("held")[k] | F.col(column).isNotNull()).withColumn(
            column, F.when(F.col("held")[k], F.col(column)))
    found = (segments.groupBy("week_start", "held", *SEGMENT)
             .agg(F.sum("cells").alias("cells"), F.sum("overrun").alias("overrun"))
             .join(week, "week_start").where(enough))
    # A segment gives way to those that hold one more of its columns and the same values.
    wider = F.explode(F.expr("filter(transform(sequence(0, 3), k -> IF(held[k], transform(held, (h, i) -> h AND i != k),"
                             " NULL)), x -> x IS NOT NULL)"))
    given_way = found.select("week_start", wider.alias("held"), *SEGMENT)
    for k, column in enumerate(SEGMENT):
        given_way = given_way.withColumn(column, F.when(F.col("held")[k], F.col(column)))
    same = ["week_start", "held", *SEGMENT]
    kept = found.alias("a").join(given_way.distinct().alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
                                                                   for c in same], "left_anti")
    return kept.select("week_start", *SEGMENT, "cells", round_money("overrun").alias("overrun"),
                       exact_ratio("overrun", "total", 1, num_scale=2, den_scale=2, factor=100).alias("share_pct"))


CHARGES = {"base_rate": "total_cost - fuel_surcharge - accessorial_cost", "fuel": "fuel_surcharge",
           "accessorial": "accessorial_cost"}
STEPS = ["volume", "lane_mix", "carrier_mix", "charge"]


def explain_weekly_cost_change(detail: DataFrame) -> DataFrame:
    """Why the network's cost moved since the prior week, in effects that depend on no order.

    Cost is units x each lane's share x each carrier's share of the lane x its
    charges per unit. An effect is its factor's Shapley value: the mean change of cost
    as the factor turns from the prior week's values to the present ones, over
    all orders. Each charge is a game of four factors, and the games add up.
    Lanes and carriers absent in one week take its missing shares and rates from
    the other. Works on sums per week, lane and carrier.
    """
    cells = detail.where((F.col("missing_cost_flag") == 0) & (F.col("units") > 0)).groupBy(*LANE_WEEK, "carrier").agg(
        F.sum("units").cast("double").alias("units"),
        *[F.sum(F.expr(cost)).cast("double").alias(name) for name, cost in CHARGES.items()],
        F.sum("total_cost").alias("cost"))
    weeks = cells.groupBy("week_start").agg(F.sum("cost").alias("cost"), F.sum("units").alias("week_units"))
    by_week = Window.orderBy("week_start")  # one row a week
    weeks = weeks.select("week_start", "cost", "week_units", F.lead("week_start").over(by_week).alias("next_week"),
                         F.lag("cost").over(by_week).alias("prior_cost"))

    # Each cell counts in its own week as present (1) and in the next one as prior (0).
    both = cells.drop("cost").join(weeks.select("week_start", "next_week", "week_units"), "week_start").withColumn(
        "at", F.explode(F.array(F.struct(F.col("week_start").alias("week"), F.lit(1).alias("now")),
                                F.struct(F.col("next_week").alias("week"), F.lit(0).alias("now")))))
    measures = ["units", *CHARGES]
    pairs = both.where("at.week IS NOT NULL").groupBy(F.col("at.week").alias("week"), *LANE, "carrier").agg(
        *[F.coalesce(F.sum(F.when(F.col("at.now") == now, F.col(m))), F.lit(0.0)).alias(f"{m}{now}")
          for m in measures for now in (0, 1)])
    on_lane = Window.partitionBy("week", *LANE)
    pairs = pairs.select("*", *[F.sum(f"units{now}").over(on_lane).alias(f"lane{now}") for now in (0, 1)])

    def or_other(top: str, under: str, now: int) -> Column:
        """A quotient of one week, or of the other where the week has no divisor."""
        return F.coalesce(F.try_divide(f"{top}{now}", f"{under}{now}"), F.try_divide(f"{top}{1 - now}", f"{under}{1 - now}"))

    rates = pairs.select("week", "lane0", "lane1", *[
        or_other(top, under, now).alias(f"{name}{now}") for now in (0, 1)
        for name, top, under in [("share", "units", "lane"), *[(c, c, "units") for c in CHARGES]]])
    # Cost under each choice of weeks for lane units, carrier shares and one charge.
    sums = rates.groupBy("week").agg(*[
        F.sum(F.col(f"lane{lane}") * F.col(f"share{share}") * F.col(f"{charge}{rate}")).alias(f"{charge}{lane}{share}{rate}")
        for charge in CHARGES for lane, share, rate in product((0, 1), repeat=3)])
    units = weeks.select(F.col("next_week").alias("week"), F.col("week_units").alias("units0")).where("week IS NOT NULL")
    sums = (sums.join(units, "week").join(weeks.select(F.col("week_start").alias("week"), "cost", "prior_cost",
                                                       F.col("week_units").alias("units1")), "week"))

    def value(charge: str, present: frozenset) -> Column:
        volume, lane, share, rate = (int(step in present) for step in STEPS)
        # Lane units of one week, scaled to the volume of the other.
        scale = F.lit(1.0) if volume == lane else F.col(f"units{volume}") / F.col(f"units{lane}")
        return F.col(f"{charge}{lane}{share}{rate}") * scale

    def effect(step: str, charge: str) -> Column:
        others, total = [s for s in STEPS if s != step], F.lit(0.0)
        for n in range(len(STEPS)):
            weight = factorial(n) * factorial(len(STEPS) - n - 1) / factorial(len(STEPS))
            for present in combinations(others, n):
                gain = value(charge, frozenset([*present, step])) - value(charge, frozenset(present))
                total = total + gain * F.lit(weight)
        return total

    def money(parts: list[Column], name: str) -> Column:
        return F.round(sum(parts[1:], parts[0]), 2).cast("decimal(18,2)").alias(f"{name}_effect")

    return sums.select(F.col("week").alias("week_start"), round_money("cost").alias("actual_cost"),
                       round_money("cost - prior_cost").alias("cost_change"),
                       *[money([effect(step, c) for c in CHARGES], step) for step in STEPS[:-1]],
                       *[money([effect("charge", c)], c) for c in CHARGES])


# A longest run of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def accessorial_causes(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Which words in the sites' remarks go with extra accessorial charges and late arrival.

    A word counts once a shipment. What a shipment would be expected to pay is the mean
    of its lane's invoiced shipments that were as punctual. Shipments are summed per
    word, lane and punctuality first, with all of them under no word, in one pass.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("remarks", F.lit(""))), F.lit(WORD), F.lit(0)))
    peers = [*LANE, "on_time_flag"]
    sums = (shipments.select("shipment_id", *peers, words.alias("words"))
            .join(costs.select("shipment_id", "accessorial_cost"), "shipment_id")
            .select(*peers, "accessorial_cost",
                    F.explode(F.concat(F.array(F.lit(None).cast("string")), "words")).alias("word"))
            .groupBy("word", *peers).agg(F.count(F.lit(1)).alias("n"), F.sum("accessorial_cost").alias("charged")))
    usual = sums.where("word IS NULL").select(*peers, exact_ratio("charged", "n", 2, num_scale=2).alias("usual"))
    extra = F.expr("CAST(charged - n * usual AS DECIMAL(28,2))")
    found = sums.where("word IS NOT NULL").join(usual, peers).groupBy("word").agg(
        F.sum("n").alias("shipments"), F.sum(F.when(F.col("on_time_flag") == 0, F.col("n")).otherwise(0)).alias("late"),
        F.sum("charged").alias("charged"), F.sum(extra).alias("extra"))
    return found.select("word", "shipments", exact_ratio("late", "shipments", 1, factor=100).alias("late_pct"),
                        exact_ratio("charged", "shipments", 2, num_scale=2).alias("accessorial_per_shipment"),
                        round_money("extra").alias("extra_total"),
                        exact_ratio("extra", "shipments", 2, num_scale=2).alias("extra_per_shipment"))
