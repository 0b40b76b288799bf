"""Reusable plan-versus-actual measures over caller-named columns.

Each helper takes SQL expressions of its inputs (column names, usually) and
returns Column expressions, so a report computes all its outputs in one
``select`` from the same exact inputs; no output is derived from another
output that was already rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costbridge.functions.rounding import exact_ratio, round_money

# The five driver labels, in the order their rules are tried.
DATA_QUALITY = "Data quality: missing cost record"
RATE_PRESSURE = "Rate pressure"
RATE_FAVORABILITY = "Rate favorability"
VOLUME_ABOVE = "Volume above plan"
VOLUME_BELOW = "Volume below plan"
driver_labels = [DATA_QUALITY, RATE_PRESSURE, RATE_FAVORABILITY, VOLUME_ABOVE, VOLUME_BELOW]


def cost_per_unit(cost: str, units: str, places: int = 4) -> Column:
    """Money over units, ``places`` decimals; null for zero units."""
    return exact_ratio(cost, units, places, num_scale=2, den_scale=0)


def plan_variance(actual_units: str, planned_units: str, actual_cost: str,
                  planned_cost: str) -> dict[str, Column]:
    """Unit variance, cost variance and cost variance percent (actual minus plan)."""
    return {
        "unit_variance": F.expr(f"CAST(({actual_units}) - ({planned_units}) AS BIGINT)"),
        "cost_variance": round_money(f"({actual_cost}) - ({planned_cost})"),
        "cost_variance_pct": exact_ratio(f"({actual_cost}) - ({planned_cost})", planned_cost, 1,
                                         num_scale=2, den_scale=2, factor=100),
    }


def volume_rate_split(actual_units: str, actual_cost: str, planned_units: str,
                      planned_cost: str) -> dict[str, Column]:
    """Two-factor bridge at the unrounded plan rate ``Cp / Up``.

    volume = (Ua - Up) Cp / Up and rate = (Ca Up - Ua Cp) / Up, each rounded
    to cents on its own, so the parts may miss the total by a cent. Zero
    planned units make both parts null.
    """
    ua, up = f"CAST(({actual_units}) AS DECIMAL(20,0))", f"CAST(({planned_units}) AS DECIMAL(20,0))"
    volume_num = f"({ua} - {up}) * ({planned_cost})"
    rate_num = f"({actual_cost}) * {up} - {ua} * ({planned_cost})"
    return {
        "volume_variance": exact_ratio(volume_num, planned_units, 2, num_scale=2),
        "rate_variance": exact_ratio(rate_num, planned_units, 2, num_scale=2),
    }


def service_level(on_time: str, shipments: str) -> Column:
    """On-time percent from counts, one decimal; null without shipments."""
    return exact_ratio(on_time, shipments, 1, factor=100)


def classify_driver_note(missing: str, volume: str, rate: str) -> Column:
    """The main cause of a lane-week's variance, first matching rule wins.

    Missing cost beats everything; a rate part at least as large as the
    volume part names the rate by its sign; otherwise the volume sign decides.
    A comparison with null is not taken, so null parts and a lane exactly on
    plan fall through to the last label.
    """
    rate_dominates = F.abs(F.col(rate)) >= F.abs(F.col(volume))
    return (F.when(F.col(missing) > 0, F.lit(DATA_QUALITY))
            .when(rate_dominates & (F.col(rate) > 0), F.lit(RATE_PRESSURE))
            .when(rate_dominates & (F.col(rate) < 0), F.lit(RATE_FAVORABILITY))
            .when(F.col(volume) > 0, F.lit(VOLUME_ABOVE))
            .otherwise(F.lit(VOLUME_BELOW)))
