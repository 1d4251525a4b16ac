"""JSON documents compared as parsed JSON with the stored rows."""

import json
import os
from decimal import Decimal
from stallworks.sources.requests import decode_requests_job
from tests.oracle import duck


def test_decoded_json_bodies_match_a_json_parser(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = duck(root).execute(
        "SELECT DISTINCT seq, body, content_type FROM request_log WHERE body IS NOT NULL"
    ).fetchall()
    want = {}
    for seq, body, ct in rows:
        if ct and ct.startswith("application/x-www-form-urlencoded"):
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            want[seq] = None
            continue
        if not isinstance(obj, dict):
            want[seq] = None
            continue

        def text(v):
            if isinstance(v, str):
                return v
            if isinstance(v, bool):
                return "true" if v else "false"
            return json.dumps(v, separators=(",", ":"))

        want[seq] = {k: text(v) for k, v in obj.items() if v is not None}
    got = {r.seq: (r.payload, r.malformed) for r in decode_requests_job(spark, root).collect() if r.seq in want}
    assert set(got) == set(want)
    for seq, payload in want.items():
        if payload is None:
            assert got[seq] == (None, True)
        else:
            assert got[seq] == (payload, False)
