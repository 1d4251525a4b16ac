"""Request bodies, written for the tests, with the payload each must give."""

import pytest

from stallworks.sources.requests import with_payload

JSON_BODIES = {
    '{"rent": 12345678.50, "n": [1.50, 2]}': {"rent": "12345678.50", "n": "[1.50,2]"},
    '{"a": 1e3, "b": {"c": 2.0}}': {"a": "1e3", "b": '{"c":2.0}'},
    '{"a": "x \\" 1.50", "b": 12.50}': {"a": 'x " 1.50', "b": "12.50"},
    '{"a": 1.5, "a": 2.50}': {"a": "2.50"},
    ' {"a": null, "b": true} ': {"b": "true"},
    "{}": {},
    "{'a': 1}": None,
    '{"a": NaN}': None,
    '{"a":1}{"b":2}': None,
    '{"a":1}}': None,
    '{"a":1},{"b":2}': None,
    '{"a": 01.5}': None,
    '{"a": 1': None,
    "[1]": None,
    "": None,
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(body, "application/json") for body in JSON_BODIES]
    return {r.body: r for r in with_payload(spark.createDataFrame(rows, "body string, content_type string")).collect()}


@pytest.mark.parametrize("body", JSON_BODIES)
def test_json_body(decoded, body):
    assert decoded[body].payload == JSON_BODIES[body]
    assert decoded[body].malformed == (JSON_BODIES[body] is None)
