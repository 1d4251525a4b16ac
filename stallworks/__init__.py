"""stallworks: food-court marketplace data jobs on Spark.

Every job takes whole tables (or a log of requests) as DataFrames and
returns DataFrames: catalogue and cart reads, pricing, checkout,
promo checks, compliance reports, validation of request payloads and
the table changes those requests make.
"""

__version__ = "0.1.0"
