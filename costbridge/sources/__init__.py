"""Readers, loaders and writers for the review's inputs and reports."""

from costbridge.sources.tables import read_table, table_path
from costbridge.sources.accept import (Loaded, accept_costs, accept_late_costs,
                                       accept_plan, accept_shipments,
                                       load_actual_costs, load_shipments,
                                       load_weekly_plan)

__all__ = ["read_table", "table_path", "Loaded", "accept_costs", "accept_late_costs",
           "accept_plan", "accept_shipments", "load_actual_costs", "load_shipments",
           "load_weekly_plan"]
