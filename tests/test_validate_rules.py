from stallworks.plans import validation as v
from stallworks.sources.tables import Tables


def test_the_shared_run_agrees_with_each_validator(spark, sf001):
    t = Tables(spark, sf001)
    log, known = t.request_log, (t.stalls, t.inspections)
    rows = lambda out: {(r.seq, r.valid, tuple(r.error_fields)) for r in out.results.select("seq", "valid", "error_fields").collect()}
    first, every = rows(v.validate_rules(log, *known, "first")), rows(v.validate_rules(log, *known))
    for single in (v.validate_cart_requests(log), v.validate_inspections(log, t.stalls), v.validate_grades(log, *known)):
        assert rows(single) and rows(single) <= first
    assert rows(v.validate_users(log)) and rows(v.validate_users(log)) <= every
