"""The shared validation runner.

A rule set is an ordered list of (field, failed) pairs, where ``failed``
is a Column that is true when the rule is broken; a rule that evaluates
to NULL counts as broken, so a missing value can never pass by accident.
``first`` mode reports only the first failing field (an early return in
a request handler); ``all`` mode reports every failing field, plus every
field the rule set does not know, sorted (a schema validator that does
not stop early and allows no unknown keys).  A malformed body fails as
``body`` alone in both modes.

``problems`` tells each failing field with the value that was sent and
what the rule expects, for whoever has to answer or repair the request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    field: str
    failed: Column
    expects: str = "is missing or not allowed"


@dataclass
class Validated:
    """One row per request with ``valid`` and ``error_fields``, and the
    same rows split into accepted and rejected."""

    results: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.results.where(F.col("valid"))

    @property
    def rejected(self) -> DataFrame:
        return self.results.where(~F.col("valid"))


def problems(rules: list[Rule], mode: str = "first", known: list[str] | None = None,
             payload: str = "payload", malformed: str = "malformed") -> Column:
    """The broken rules as an array of (field, value, message).

    Several rules of one field may fail together; each gives its own message."""
    if mode not in ("first", "all"):
        raise ValueError("mode must be 'first' or 'all'")

    def problem(name: Column, message: str) -> Column:
        return F.struct(name.alias("field"), F.element_at(F.col(payload), name).alias("value"),
                        F.concat_ws(" ", name, F.lit(message)).alias("message"))

    body = F.array(F.struct(F.lit("body").alias("field"), F.lit(None).cast("string").alias("value"),
                            F.lit("body can't be read").alias("message")))
    found = F.array_compact(F.array(*[
        F.when(F.coalesce(r.failed, F.lit(True)), problem(F.lit(r.field), r.expects)) for r in rules
    ])) if rules else F.filter(body, lambda _: F.lit(False))
    if mode == "first":
        found = F.slice(found, 1, 1)
    else:
        if known is not None:
            unknown = F.array_except(F.map_keys(F.col(payload)), F.array(*[F.lit(k) for k in known]))
            found = F.concat(found, F.transform(unknown, lambda name: problem(name, "is not a field of this request")))
        found = F.array_sort(F.array_distinct(found))
    return F.when(F.col(malformed), body).otherwise(found)


def error_fields(rules: list[Rule], mode: str = "first", known: list[str] | None = None,
                 payload: str = "payload", malformed: str = "malformed") -> Column:
    """The names of the failing fields."""
    return fields_of(problems(rules, mode, known, payload, malformed))


def fields_of(found: Column) -> Column:
    return F.array_distinct(F.transform(found, lambda p: p["field"]))


def run_rules(df: DataFrame, rules: list[Rule], mode: str = "first", known: list[str] | None = None) -> DataFrame:
    """Add ``error_fields`` and ``valid`` to request rows."""
    errs = error_fields(rules, mode, known)
    return df.withColumn("error_fields", errs).withColumn("valid", F.size("error_fields") == 0)
