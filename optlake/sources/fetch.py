"""Turn planned requests into landed payload rows with a caller-supplied client.

Network access is per request, so this is the one step that runs Python on
the executors: ``repartition(n)`` bounds how many requests run at once (one
task per partition, requests in a partition one after another) and
``mapInPandas`` streams Arrow batches through the client. Failures become
rows with an ``error`` column instead of failing the job, so a retry only
re-requests what failed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

from optlake.sources.schemas import PAYLOAD_DDL

# A client answers one request: (endpoint, request parameters) -> (body text or None, error or None).
Client = Callable[[str, dict], tuple[str | None, str | None]]


def fetch_payloads(requests: DataFrame, client_factory: Callable[[], Client], concurrency: int) -> DataFrame:
    """Landed payloads for ``requests`` (``payload_id``, ``endpoint``, ``request``).

    ``client_factory`` is called once per task on the executors, so clients
    (sessions, rate limiters) are never shipped from the Spark driver.
    """
    if concurrency < 1:
        raise ValueError("concurrency must be positive")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            bodies, errors, fetched = [], [], []
            for endpoint, request in zip(batch["endpoint"], batch["request"]):
                params = dict(request) if request is not None else {}
                # A failed request becomes a row with its error, not a failed job.
                try:
                    body, error = client(endpoint, params)
                except Exception as exc:
                    body, error = None, type(exc).__name__
                bodies.append(body)
                errors.append(error)
                fetched.append(datetime.now(timezone.utc).replace(tzinfo=None))
            yield pd.DataFrame({"payload_id": batch["payload_id"], "endpoint": batch["endpoint"],
                                "request": batch["request"], "fetched_at": fetched, "body": bodies,
                                "error": errors})

    planned = requests.select("payload_id", "endpoint", "request").repartition(concurrency)
    return planned.mapInPandas(run, PAYLOAD_DDL)
