"""costbridge: plan-versus-actual freight cost analytics on Spark.

From shipment records, carrier invoices and a weekly lane cost plan, the
library builds a weekly business review: lane-week actuals, plan against
actual, a volume/rate variance bridge, ranked and labelled drivers and
week-over-week movement, together with the data-quality checks and the
late-invoice restatement that make those figures safe to publish.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own relational operators; money stays in exact decimals.
"""

__version__ = "0.1.0"
