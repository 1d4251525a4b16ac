"""Refusals of the database load on small tables made up for the test."""

from stallworks.plans.database_load import with_refusals


def test_each_refusal_names_its_reason(spark):
    stalls = spark.createDataFrame([(1,), (2,)], "stall_id long")
    accounts = spark.createDataFrame([
        (1, "Ann", "a@x.sg", "vendor", 1),
        (2, "Ben", "A@X.sg", "customer", None),
        (3, "Cai", "c@x.sg", "chef", None),
        (4, "Dee", "d@x.sg", "vendor", 9),
        (5, "E" * 101, "e@x.sg", "admin", None),
        (6, "Fay", "f@x.sg", "admin", None),
        (6, "Fay", "g@x.sg", "admin", None),
        (None, "Gus", "h@x.sg", "admin", None),
    ], "user_id long, name string, email string, role string, stall_id long")
    got = with_refusals(accounts, "accounts", {"stalls": stalls}).select("user_id", "refused").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (1, None), (2, "lower(email) taken"), (3, "bad role"), (4, "no stall_id in stalls"), (5, "name too long"),
        (6, "repeated user_id"), (6, "repeated user_id"), (None, "no user_id"),
    ], key=repr)
