"""Distributed client for the live weather service."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, url_encode, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from garoa.collection import http
from garoa.collection.outcomes import (
    EXHAUSTED,
    REQUEST_KEY,
    calls_for_forecast,
    judge_calls,
    settle,
)
from garoa.collection.policy import ARCHIVE, FORECAST, RetryPolicy
from garoa.collection.service import RecordedService
from garoa.functions.clock import LOCAL_ZONE, Period
from garoa.grains import Grain
from garoa.schemas import API_CALLS
from garoa.sources.tables import Table
from garoa.workspace import materialize


@dataclass(frozen=True)
class LiveService:
    """Client for the archive and forecast endpoints, with ``tasks`` tasks sharing a ``calls_per_second`` rate limit.

    A lock serializes fetches, so the limit applies across all callers of one instance, such as both grains.
    Each attempt is one pass over the pending requests, so they all share a single backoff between attempts.
    Tasks write responses directly to the table at ``log_path``, with a commit roughly every ``commit_every_s``
    seconds. Logged calls are never repeated: reuse the path to resume a run, or use a new one to get fresh
    responses.
    """

    archive_url: str
    forecast_url: str
    log_path: str
    calls_per_second: float = 10.0
    tasks: int = 8
    transport: http.Transport = http.get
    sleep: Callable[[float], None] = time.sleep
    commit_every_s: float = 300.0
    _turn: threading.Lock = field(
        default_factory=threading.Lock, repr=False, compare=False
    )

    def calls(
        self,
        requests: DataFrame,
        grain: Grain,
        period: Period,
        policy: RetryPolicy,
        time_zone: str = LOCAL_ZONE,
    ) -> DataFrame:
        """Send the requests, retrying according to ``policy``, and return their call log records."""
        call_log = Table(requests.sparkSession, f"{self.log_path}/{grain.name}")

        def read_log(retry_policy: RetryPolicy) -> DataFrame:
            return RecordedService(call_log.read(API_CALLS)).calls(
                requests, grain, period, retry_policy
            )

        def call_endpoint(
            candidates: DataFrame, endpoint: str, attempt_policy: RetryPolicy
        ) -> None:
            to_fetch = candidates.join(
                read_log(attempt_policy).where(col("endpoint") == endpoint),
                REQUEST_KEY,
                "left_anti",
            )
            to_fetch = materialize(
                to_fetch.select(
                    *REQUEST_KEY, self._url(grain, endpoint, time_zone).alias("url")
                )
            )
            num_batches = math.ceil(
                to_fetch.count() / max(1, self.calls_per_second * self.commit_every_s)
            )
            for batch_id in range(num_batches):
                batch = to_fetch.where(
                    pmod(xxhash64(*REQUEST_KEY), lit(num_batches)) == batch_id
                )
                with self._turn:
                    call_log.append(self._fetch(batch, grain, endpoint, attempt_policy))

        pending = requests.select(*REQUEST_KEY, "latitude", "longitude")
        for attempt in policy.attempts:
            attempt_policy = replace(policy, attempts=range(attempt, attempt + 1))
            call_endpoint(pending, ARCHIVE, attempt_policy)
            if policy.fallback:
                archive_calls = judge_calls(
                    read_log(attempt_policy).where(col("endpoint") == ARCHIVE), grain
                )
                fallback_requests = pending.join(
                    archive_calls.where(calls_for_forecast(col("verdict"))),
                    REQUEST_KEY,
                    "left_semi",
                )
                call_endpoint(fallback_requests, FORECAST, attempt_policy)
            if attempt == policy.attempts[-1]:
                break
            retryable = settle(
                read_log(attempt_policy), grain, attempt_policy, pending
            ).where(col("outcome") == EXHAUSTED)
            pending = materialize(
                retryable.select(*pending.columns).dropna(
                    subset=["latitude", "longitude"]
                )
            )
            if pending.isEmpty():
                break
            self.sleep(policy.wait_after(attempt))
        return read_log(policy)

    def _fetch(
        self, requests: DataFrame, grain: Grain, endpoint: str, policy: RetryPolicy
    ) -> DataFrame:
        interval_s = self.tasks / self.calls_per_second
        fetch = partial(
            http.fetch_paced,
            transport=self.transport,
            interval_s=interval_s,
            timeout_s=policy.timeout_s,
        )
        return (
            requests.repartition(self.tasks, *REQUEST_KEY)
            .mapInArrow(fetch, from_arrow_schema(http.RESPONSE_SCHEMA))
            .withColumns(
                {
                    "grain": lit(grain.name),
                    "endpoint": lit(endpoint),
                    "attempt": lit(policy.attempts[0]),
                }
            )
            .select(*API_CALLS.names)
        )

    def _url(self, grain: Grain, endpoint: str, time_zone: str) -> Column:
        base_url = self.archive_url if endpoint == ARCHIVE else self.forecast_url
        day = col("data_referencia")
        params = {
            "latitude": col("latitude"),
            "longitude": col("longitude"),
            "timezone": url_encode(lit(time_zone)),
            **(
                {"start_date": day, "end_date": day}
                if endpoint == ARCHIVE
                else {"past_days": lit(1)}
            ),
        }
        url_prefix = f"{base_url}{'&' if '?' in base_url else '?'}{grain.member}={','.join(grain.arrays)}"
        return concat(
            lit(url_prefix),
            *[
                concat(lit(f"&{name}="), value.cast("string"))
                for name, value in params.items()
            ],
        )
