"""Fetch one payload per key on the executors, using a pluggable transport."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import parse_qsl, quote, urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Returns the response body for a path, or None if not found. Raises if the request fails.
Transport = Callable[[str], str | None]

RESPONSES_PER_BATCH = 256


def fetch(
    requests_df: DataFrame, transport: Transport, num_tasks: int | None = None
) -> DataFrame:
    """Request each distinct row's ``path`` and add the response ``body`` or ``error``.

    ``num_tasks`` limits concurrent requests. Each task processes one range of paths in sorted
    order. Every action on the result resends the requests, so materialize it first.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Response bodies are much larger than paths, so yield them in smaller chunks.
            for start in range(0, len(batch), RESPONSES_PER_BATCH):
                chunk = batch.iloc[start : start + RESPONSES_PER_BATCH]
                bodies, errors = zip(
                    *(_try_request(transport, path) for path in chunk["path"])
                )
                yield chunk.assign(body=bodies, error=errors)

    schema = (
        StructType(list(requests_df.schema))
        .add("body", "string")
        .add("error", "string")
    )
    num_tasks = num_tasks or requests_df.sparkSession.sparkContext.defaultParallelism
    sorted_df = (
        requests_df.distinct()
        .repartitionByRange(num_tasks, "path")
        .sortWithinPartitions("path")
    )
    return sorted_df.mapInPandas(fetch_partition, schema)


def fetch_pages(
    keys_df: DataFrame,
    transport: Transport,
    build_path: Callable[[str, int], str],
    page_size: int,
    num_tasks: int | None = None,
) -> DataFrame:
    """Fetch every page once for each distinct ``request_key``, starting at page 1.

    Pagination stops at the first response that is not a JSON array of at least ``page_size``
    entries. Returns the key, ``page``, ``path``, ``body`` and ``error``. As with :func:`fetch`,
    materialize the result first.
    """

    def paginate(key: str) -> Iterator[tuple]:
        for page in count(1):
            body, error = _try_request(transport, build_path(key, page))
            yield key, page, build_path(key, page), body, error
            if _count_entries(body) < page_size:
                return

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row
            for batch in batches
            for key in batch["request_key"]
            for row in paginate(key)
        )
        while chunk := list(islice(rows, RESPONSES_PER_BATCH)):
            yield pd.DataFrame(chunk)

    schema = "request_key STRING, page BIGINT, path STRING, body STRING, error STRING"
    num_tasks = num_tasks or keys_df.sparkSession.sparkContext.defaultParallelism
    return (
        keys_df.select("request_key")
        .distinct()
        .repartition(num_tasks)
        .mapInPandas(fetch_partition, schema)
    )


def _try_request(transport: Transport, path: str) -> tuple[str | None, str | None]:
    try:
        return transport(path), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"


def _count_entries(body: str | None) -> int:
    try:
        content = json.loads(body or "")
    except ValueError:
        return 0
    return len(content) if isinstance(content, list) else 0


@dataclass(frozen=True)
class RoutedTransport:
    """Routes each path to a transport by its first segment, such as ``protocol`` or ``coins``."""

    routes: Mapping[str, Transport]

    def __call__(self, path: str) -> str | None:
        return self.routes[path.partition("/")[0]](path)


@dataclass(frozen=True)
class UrlTransport:
    """Requests ``<base_url>/<path>``, pausing before each request to respect a rate limit.

    The path is URL-encoded and may end in a query string, to which ``parameters`` are appended.
    """

    base_url: str
    parameters: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    pause_seconds: float = 0.0
    timeout_seconds: float = 60.0

    def __call__(self, path: str) -> str | None:
        resource, _, raw_query = path.rpartition("?")
        path, query_params = (
            (resource, parse_qsl(raw_query))
            if resource and "=" in raw_query
            else (path, [])
        )
        query_params += self.parameters.items()
        query = f"?{urlencode(query_params)}" if query_params else ""
        request = Request(
            f"{self.base_url}/{quote(path)}{query}", headers=dict(self.headers)
        )
        time.sleep(self.pause_seconds)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.read().decode()
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                return None
            raise
