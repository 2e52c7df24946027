"""Only a value that is exactly one JSON object is a request. The values are made up for the test."""

from __future__ import annotations

import pytest

from viewtally.sources.weblogs import parse_requests

GOOD = '{"ip": "192.0.2.1", "sequence": 7, "other": {"a": [1]}}'


@pytest.mark.parametrize(
    ("value", "is_request"),
    [
        (GOOD, True),
        (f"  {GOOD}\n", True),
        ("{}", True),
        (None, False),
        ("", False),
        ("null", False),
        ("7", False),
        ("[]", False),
        (f"[{GOOD}]", False),
        (GOOD[:-1], False),
        (f"{GOOD} junk", False),
        (f"{GOOD}] junk", False),
        (f"{GOOD} {GOOD}", False),
        (f"{GOOD},{GOOD}", False),
        (f"{GOOD},{GOOD}] junk", False),
        ("{'ip': '192.0.2.1'}", False),
        ('{"ip": NaN}', False),
    ],
)
def test_one_object(spark, value, is_request):
    row = parse_requests(spark.createDataFrame([(1, value)], "key long, value string")).first()
    assert row.bad_json != is_request
    assert (row.request is not None) == is_request
    if value and value.strip() == GOOD:
        assert (row.request.ip, row.request.sequence) == ("192.0.2.1", "7")
