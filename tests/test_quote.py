from pyspark.sql import functions as F

from stallworks.functions.rules import order_fees


def test_fee_boundaries(spark):
    rows = [("13.00", False), ("13.00", True), ("12.00", True), ("11.99", True), ("5.00", True), ("0.00", True), (None, True)]
    df = spark.createDataFrame(rows, "s string, d boolean").select(
        F.col("s").cast("decimal(10,2)").alias("s"), "d"
    )
    fees = order_fees(F.col("s"), F.col("d"))
    got = [tuple(str(x) for x in r) for r in df.select(*[v for v in fees.values()]).collect()]
    assert got == [
        ("13.00", "0.00", "0.00", "13.00", "12.00"),
        ("13.00", "5.00", "0.00", "18.00", "12.00"),
        ("12.00", "5.00", "0.00", "17.00", "12.00"),
        ("11.99", "5.00", "0.01", "17.00", "12.00"),
        ("5.00", "5.00", "7.00", "17.00", "12.00"),
        ("0.00", "5.00", "12.00", "17.00", "12.00"),
        ("0.00", "5.00", "12.00", "17.00", "12.00"),
    ]
