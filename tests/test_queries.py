"""Every job that has SQL stating its result, against DuckDB over the same tables."""

import pytest

from stallworks.plans import accounts, reports
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    import os

    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("block", [3, 1000])
def test_late_arrivals_across_many_blocks(spark, sf001, block):
    from stallworks.sources.tables import Tables

    out = reports.late_arrivals(Tables(spark, sf001).request_log, block=block)
    assert_same(out, duck(sf001), reports.LATE_ARRIVALS_SQL, f"late_arrivals block={block}")
