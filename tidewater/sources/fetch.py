"""Fetching API responses on executors.

:func:`fetch_responses` sends one request per input row inside ``mapInArrow``,
one transport per task, and turns transport errors into rows instead of
failures. The transport is pluggable: :class:`HttpTransport` calls the live
API with a timeout; :class:`ReplayTransport` answers from a logged response
carried on the request row, which reproduces a past run without the network.

Fetching is not repeatable (each call returns a new person) and a retried task
fetches again, so land the responses (see :mod:`tidewater.sinks.landing`)
before transforming them.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


# Ship this module's transports with the task, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_FIELDS = [
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("elapsed_ms", T.IntegerType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
]


@dataclass
class Reply:
    status: int | None
    body: str | None
    error: str | None = None


class HttpTransport:
    """GET ``row[url_col]`` with a timeout; HTTP error statuses are replies, not exceptions."""

    def __init__(self, url_col: str = "url", timeout_s: float = 10.0):
        self.url_col = url_col
        self.timeout_s = timeout_s

    def __call__(self, row: dict) -> Reply:
        try:
            with urllib.request.urlopen(row[self.url_col], timeout=self.timeout_s) as resp:
                return Reply(resp.status, resp.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as err:
            return Reply(err.code, err.read().decode("utf-8", "replace"))
        except Exception as err:
            return Reply(None, None, f"{type(err).__name__}: {err}")


class ReplayTransport:
    """Answer each request from a logged response carried on its row (status, body, error columns)."""

    def __init__(self, status_col: str = "logged_status", body_col: str = "logged_body", error_col: str = "logged_error"):
        self.cols = (status_col, body_col, error_col)

    def __call__(self, row: dict) -> Reply:
        status, body, error = (row.get(c) for c in self.cols)
        return Reply(None, None, error) if error is not None else Reply(status, body)


def fetch_responses(
    requests: DataFrame,
    transport: Callable[[], Callable[[dict], Reply]] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """One response row per request row: the kept request columns plus fetched_at,
    elapsed_ms, status, body and error. ``transport`` is a factory called once per task."""
    keep = keep or ["request_id"]
    make = transport or HttpTransport
    schema = T.StructType([requests.schema[c] for c in keep] + FETCH_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = make()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                sent = datetime.now(timezone.utc)
                start = time.perf_counter()
                try:
                    reply = send(row)
                except Exception as err:
                    reply = Reply(None, None, f"{type(err).__name__}: {err}")
                elapsed = None if reply.error is not None else int((time.perf_counter() - start) * 1000)
                out.append(
                    {**{c: row[c] for c in keep}, "fetched_at": sent, "elapsed_ms": elapsed,
                     "status": reply.status, "body": reply.body, "error": reply.error}
                )
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return requests.mapInArrow(run, schema)
