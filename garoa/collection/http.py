"""Executor-side HTTP client: rate-limited GET requests that record errors instead of raising."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

Transport = Callable[[str, float], tuple[int, str]]

RESPONSE_SCHEMA = pa.schema(
    [
        ("codigo_ibge", pa.int64()),
        ("data_referencia", pa.date32()),
        ("requested_at", pa.timestamp("us", "UTC")),
        ("elapsed_ms", pa.int32()),
        ("status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)


def get(url: str, timeout_s: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. Raises only if no response is received."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_s)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", "replace")


def fetch_paced(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    interval_s: float,
    timeout_s: float,
) -> Iterator[pa.RecordBatch]:
    """Request each row's ``url``, starting at most one call per ``interval_s``."""
    next_call_at = time.monotonic() + interval_s
    for batch in batches:
        responses = []
        for request in batch.to_pylist():
            time.sleep(max(0.0, next_call_at - time.monotonic()))
            started_at = time.monotonic()
            requested_at = time.time_ns() // 1000
            next_call_at = started_at + interval_s
            response = _send_request(transport, request["url"], timeout_s)
            elapsed_ms = round((time.monotonic() - started_at) * 1000)
            responses.append(
                {
                    **request,
                    **response,
                    "requested_at": requested_at,
                    "elapsed_ms": elapsed_ms,
                }
            )
        yield pa.RecordBatch.from_pylist(responses, RESPONSE_SCHEMA)


def _send_request(transport: Transport, url: str | None, timeout_s: float) -> dict:
    if url is None:
        return {"error": "the location has no coordinates"}
    try:
        status, body = transport(url, timeout_s)
        return {
            "status": pa.scalar(status, pa.int32()),
            "body": pa.scalar(body, pa.string()),
        }
    except Exception as exc:
        # Catch every error, including Arrow conversion errors, so one failed call does not lose the other responses.
        return {
            "error": f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()
        }


# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
