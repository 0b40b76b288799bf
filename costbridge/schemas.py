"""Declared schemas of the three inputs and of late invoices.

Inputs are always read with these schemas, never inferred, so a file whose
columns do not fit fails the load instead of silently changing type.
"""

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 4)

SHIPMENTS = StructType([
    StructField("shipment_id", StringType()),
    StructField("week_start", DateType()),
    StructField("region", StringType()),
    StructField("lane", StringType()),
    StructField("origin_fc", StringType()),
    StructField("destination_fc", StringType()),
    StructField("carrier", StringType()),
    StructField("ship_mode", StringType()),
    StructField("units", LongType()),
    StructField("planned_transit_days", LongType()),
    StructField("actual_transit_days", LongType()),
    StructField("on_time_flag", IntegerType()),
    StructField("shipped_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("remarks", StringType()),
])

COSTS = StructType([
    StructField("shipment_id", StringType()),
    StructField("linehaul_cost", MONEY),
    StructField("fuel_surcharge", MONEY),
    StructField("accessorial_cost", MONEY),
    StructField("total_cost", MONEY),
    StructField("invoice_status", StringType()),
    StructField("invoiced_at", TimestampType()),
    StructField("invoice_id", LongType()),
])

PLAN = StructType([
    StructField("week_start", DateType()),
    StructField("region", StringType()),
    StructField("lane", StringType()),
    StructField("planned_units", LongType()),
    StructField("planned_cost", MONEY),
    StructField("forecast_cost_per_unit", RATE),
])

# Columns a shipment record must fill to be accepted: shipment_id to on_time_flag.
SHIPMENT_REQUIRED = [f.name for f in SHIPMENTS.fields[:12]]
# Columns an invoice must fill to be accepted.
COST_REQUIRED = ["shipment_id", "linehaul_cost", "fuel_surcharge",
                 "accessorial_cost", "total_cost", "invoice_status"]
PLAN_REQUIRED = [f.name for f in PLAN.fields]
PLAN_KEY = ["week_start", "region", "lane"]
LANE_WEEK = ["week_start", "region", "lane"]
# The allowed values of on_time_flag.
ON_TIME_VALUES = [0, 1]

# Distances of routes, amounts billed in other currencies and exchange rate quotes.
LANE_DISTANCES = StructType([
    StructField("route_id", LongType()),
    StructField("origin_fc", StringType()),
    StructField("destination_fc", StringType()),
    StructField("miles", LongType()),
    StructField("measured_on", DateType()),
])

BILLED_AMOUNTS = StructType([
    StructField("invoice_id", LongType()),
    StructField("currency", StringType()),
    StructField("billed_total", MONEY),
])

EXCHANGE_RATES = StructType([
    StructField("quote_id", LongType()),
    StructField("currency", StringType()),
    StructField("quoted_at", TimestampType()),
    StructField("units_per_usd", DecimalType(18, 6)),
])
