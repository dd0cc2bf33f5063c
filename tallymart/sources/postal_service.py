"""Postal code lookup services, backed by HTTP or by a table of recorded responses."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.schemas import POSTAL_RESPONSES_SCHEMA, to_ddl

CODE_PLACEHOLDER = "CODE"
EXAMPLE_URL_TEMPLATE = "https://postal.example/ws/CODE/json/"

Fetch = Callable[[str, float], tuple[int, str | None]]
"""Sends one request, given its URL and a timeout in seconds, and returns the HTTP status and the body."""

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "zip_code": pa.string(),
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
    }
)


class PostalService(Protocol):
    """Interface for postal code lookups."""

    def ask(
        self, zip_codes: DataFrame, timeout_ms: int, max_concurrency: int
    ) -> DataFrame:
        """Return one ``POSTAL_RESPONSES_SCHEMA`` row per distinct ``zip_code``. A null status means no response."""


def build_request_url(zip_code: Column, template: str) -> Column:
    """Build the request URL by substituting the postal code for ``CODE`` in the template."""
    if CODE_PLACEHOLDER not in template:
        raise ValueError(
            f"The URL template must contain {CODE_PLACEHOLDER}: {template}"
        )
    return F.replace(F.lit(template), F.lit(CODE_PLACEHOLDER), zip_code)


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """Send a GET request. HTTP errors return their status with no body; connection failures raise."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except urllib.error.HTTPError as http_error:
        with http_error:
            return http_error.code, None


@dataclass(frozen=True)
class RecordedService:
    """Replays a table with one recorded response per postal code, for clusters without outbound network access."""

    replies: DataFrame

    def ask(
        self, zip_codes: DataFrame, timeout_ms: int, max_concurrency: int
    ) -> DataFrame:
        """Join postal codes to their responses. No requests are sent, so the timeout and concurrency limit are unused."""
        return zip_codes.join(self.replies, "zip_code", "left")


@dataclass(frozen=True)
class HttpService:
    """Sends one GET request per postal code from the executors, without retries."""

    url_template: str
    fetch: Fetch = http_get

    def ask(
        self, zip_codes: DataFrame, timeout_ms: int, max_concurrency: int
    ) -> DataFrame:
        """Look up postal codes in parallel, using at most ``max_concurrency`` threads across all tasks."""
        num_partitions = min(
            max_concurrency, zip_codes.sparkSession.sparkContext.defaultParallelism
        )
        requests = zip_codes.select(
            "zip_code",
            build_request_url(F.col("zip_code"), self.url_template).alias("url"),
        )
        fetch_partition = partial(
            _send_requests,
            self.fetch,
            timeout_ms / 1000,
            max_concurrency // num_partitions,
        )
        return requests.repartition(num_partitions, "zip_code").mapInArrow(
            fetch_partition, to_ddl(POSTAL_RESPONSES_SCHEMA)
        )


def _send_requests(
    fetch: Fetch, timeout: float, threads: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def send_request(request: dict) -> dict:
        start_time = time.monotonic()
        try:
            status, body = fetch(request["url"], timeout)
        except Exception:
            # A caller-supplied client may raise any exception, and one failed request must not fail the others.
            status, body = None, None
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        return {
            "zip_code": request["zip_code"],
            "http_status": status,
            "elapsed_ms": elapsed_ms,
            "body": body,
        }

    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(pool.map(send_request, batch.to_pylist())), _RESPONSE_ARROW_SCHEMA
            )
