import json
import os
import tempfile
from datetime import datetime

import pytest

from optlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="optlake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="optlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="optlake-test-")


PAYLOAD_DDL = ("payload_id bigint, endpoint string, request map<string,string>, "
               "fetched_at timestamp, body string, error string")


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def ms(text: str) -> int:
    return int((ts(text) - datetime(1970, 1, 1)).total_seconds() * 1000)


def option_body(ticks, o, h, low, c, v, status="ok"):
    return json.dumps({"result": {"status": status, "ticks": ticks, "open": o, "high": h, "low": low,
                                  "close": c, "volume": v}})


def payloads_df(spark, rows):
    """Landed payload rows: (payload_id, endpoint, request, fetched_at, body, error)."""
    return spark.createDataFrame(rows, PAYLOAD_DDL)
