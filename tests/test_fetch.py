"""Fetching planned requests with a client supplied by the caller."""

import json

from optlake.sources import payloads as pl
from optlake.sources.fetch import fetch_payloads


def fake_client():
    """A made-up exchange for the test: answers candles for one instrument, times out otherwise."""
    def call(endpoint, request):
        if request.get("instrument_id") == "1":
            body = {"result": {"status": "ok", "ticks": [1704067200000], "open": [1.0], "high": [1.0],
                               "low": [1.0], "close": [1.0], "volume": [1.0]}}
            return json.dumps(body), None
        if request.get("instrument_id") == "2":
            raise TimeoutError("made-up timeout")
        return None, "RequestTimeout"
    return call


def test_fetch_turns_failures_into_rows(spark):
    reqs = spark.createDataFrame([(i, "option_candles", {"instrument_id": str(i), "instrument_name": f"N{i}"})
                                  for i in range(1, 6)], "payload_id bigint, endpoint string, request map<string,string>")
    landed = fetch_payloads(reqs, fake_client, concurrency=3).collect()
    errors = {r.payload_id: r.error for r in landed}
    assert errors == {1: None, 2: "TimeoutError", 3: "RequestTimeout", 4: "RequestTimeout", 5: "RequestTimeout"}
    df = spark.createDataFrame(landed, fetch_payloads(reqs, fake_client, 1).schema)
    assert pl.decode_option_candles(df).count() == 1
