"""Column-level finance measures shared by every report."""

from costbridge.functions.rounding import exact_ratio, money_cents, round_money
from costbridge.functions.measures import (classify_driver_note, cost_per_unit,
                                           driver_labels, plan_variance,
                                           service_level, volume_rate_split)

__all__ = ["exact_ratio", "money_cents", "round_money", "classify_driver_note",
           "cost_per_unit", "driver_labels", "plan_variance", "service_level",
           "volume_rate_split"]
