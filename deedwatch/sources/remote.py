"""Call the source register from Spark tasks, with bounded parallelism, retries and backoff.

Each task sends one request at a time, so the task count is the number of concurrent requests. All requests
are read-only, so Spark can safely retry a lost task.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http.client import HTTPException
from itertools import batched
from typing import NamedTuple, Protocol
from urllib import error, parse, request
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from deedwatch.domain import (
    BACKOFF_SECONDS,
    NON_RETRYABLE_ERRORS,
    HTTP_OK,
    PAGE_ROUTE,
    PAGE_SIZE,
    PARALLEL_CALLS,
    PAYLOAD_ROUTE,
    START_ROUTE,
)
from deedwatch.sources.workspace import ship_library

# One row per request attempt. Parameters are recorded as they were sent.
CALL_SCHEMA = (
    "started_at timestamp_ntz, duration_ms double, route string, parameters map<string, string>,"
    " http_status int, body string, message string"
)
_ROWS_PER_BATCH = 100


class Response(NamedTuple):
    """The result of a request. `status` is None if no response was received, and `message` is set on failure."""

    status: int | None
    body: str | None = None
    message: str | None = None

    def is_final(self) -> bool:
        """Return whether the response is a success or a non-retryable error."""
        is_non_retryable = self.status in NON_RETRYABLE_ERRORS and NON_RETRYABLE_ERRORS[
            self.status
        ] in (self.body or "")
        return self.status == HTTP_OK or is_non_retryable


class Source(Protocol):
    """Transport interface for the source register. It is sent to the executors, so it must be picklable."""

    def get(self, route: str, parameters: Mapping[str, object]) -> Response: ...

    def pause(self, seconds: float) -> None: ...


@dataclass(frozen=True)
class Endpoint:
    """URL configuration for a route. `constants` are sent with every request; `names` maps parameters to API names.

    A parameter with a placeholder in `url`, as in ".../objects/{event_id}", goes in the path, not the query string.
    """

    url: str
    names: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, str] = field(default_factory=dict)

    def address(self, parameters: Mapping[str, object]) -> str:
        all_params = {**self.constants, **parameters}
        path = self.url.format_map(
            {
                name: parse.quote(str(value), safe="")
                for name, value in all_params.items()
            }
        )
        query = {
            self.names.get(name, name): value
            for name, value in all_params.items()
            if f"{{{name}}}" not in self.url
        }
        return f"{path}?{parse.urlencode(query)}" if query else path


@dataclass(frozen=True)
class HttpSource:
    """HTTP transport for the source API. `token` is called before every request to get the bearer token.

    Routes are relative to `base_url` unless overridden in `endpoints`.
    """

    base_url: str
    token: Callable[[], str] | None = field(default=None, repr=False)
    timeout_seconds: float = 30
    endpoints: Mapping[str, Endpoint] = field(default_factory=dict)

    def get(self, route: str, parameters: Mapping[str, object]) -> Response:
        headers = {"Accept": "application/json", "X-Correlation-ID": str(uuid4())}
        endpoint = self.endpoints.get(route, Endpoint(f"{self.base_url}{route}"))
        http_request = request.Request(endpoint.address(parameters), headers=headers)
        if self.token:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self.token()}"
            )
        try:
            with request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except error.HTTPError as exc:
            return Response(exc.code, exc.read().decode(errors="replace"), str(exc))
        except (OSError, HTTPException) as exc:
            return Response(None, message=f"{type(exc).__name__}: {exc}")

    def pause(self, seconds: float) -> None:
        time.sleep(seconds)


class Attempt(NamedTuple):
    """A single request attempt."""

    started_at: datetime
    duration_ms: float
    route: str
    parameters: dict[str, str]
    answer: Response

    def as_row(self) -> tuple:
        """Return the attempt as a tuple matching `CALL_SCHEMA`."""
        return *self[:-1], *self.answer


def call_with_retries(
    source: Source, route: str, parameters: Mapping[str, object]
) -> Iterator[Attempt]:
    """Send a request and yield each attempt until the response is final or retries are exhausted."""
    serialised_params = {name: str(value) for name, value in parameters.items()}
    for delay in (0, *BACKOFF_SECONDS):
        if delay:
            source.pause(delay)
        started_at = datetime.now(UTC).replace(tzinfo=None)
        timer_start = time.monotonic()
        response = source.get(route, parameters)
        yield Attempt(
            started_at,
            1000 * (time.monotonic() - timer_start),
            route,
            serialised_params,
            response,
        )
        if response.is_final():
            return


def get_json_field(response: Response, name: str, expected_type: type):
    """Return a field of the JSON body, or None if the request failed or the field is missing or of another type."""
    try:
        value = json.loads(response.body)[name] if response.status == HTTP_OK else None
    except (ValueError, TypeError, KeyError):
        return None
    return value if type(value) is expected_type else None


def _highest_seq(events: list | None, cursor: int) -> int:
    seqs = (event.get("seq") for event in events or [] if isinstance(event, dict))
    return max([cursor, *(seq for seq in seqs if type(seq) is int)])


class FeedExtent(NamedTuple):
    """A day's start offset (0: no events yet, None: unknown), the feed's highest known offset, and the request log."""

    day_start: int | None
    known_end: int
    calls: DataFrame


@dataclass(frozen=True)
class Client:
    """Fetches pages and payloads from a source as DataFrames, with at most `parallelism` concurrent requests."""

    source: Source
    parallelism: int = PARALLEL_CALLS
    page_size: int = PAGE_SIZE

    def extent(self, spark: SparkSession, cursor: int, day: date) -> FeedExtent:
        """Find the end of the feed to within two pages, using exponential search with single-event requests."""
        attempts = list(
            call_with_retries(self.source, START_ROUTE, {"date": day.isoformat()})
        )
        response = attempts[-1].answer
        day_start = (
            (get_json_field(response, "seq", int) or 0)
            if response.status == HTTP_OK
            else None
        )
        known_end = max(cursor, day_start or cursor)
        step = self.page_size
        overshot = False
        while step >= self.page_size:
            attempts += call_with_retries(
                self.source,
                PAGE_ROUTE,
                {"from": (probe_seq := known_end + step), "limit": 1},
            )
            max_seq = _highest_seq(
                get_json_field(attempts[-1].answer, "events", list), probe_seq
            )
            known_end, overshot = (
                (max_seq, overshot) if max_seq > probe_seq else (known_end, True)
            )
            step = step // 2 if overshot else step * 2
        attempts_table = pa.table(
            _to_record_batch(
                [attempt.as_row() for attempt in attempts], _arrow_schema(CALL_SCHEMA)
            )
        )
        return FeedExtent(
            day_start, known_end, spark.createDataFrame(attempts_table, CALL_SCHEMA)
        )

    def pages(self, ranges_df: DataFrame) -> DataFrame:
        """Paginate each range from its `from_seq` to its `to_seq`, or to the end of the feed if `to_seq` is null.

        Returns every attempt with the `from_seq` it requested. `gave_up` flags a cursor that failed to advance
        before the end of the range. The source may return fewer events than requested, so a partial page does
        not terminate a range that has a `to_seq`.
        """

        def fetch_pages(from_seq: int, to_seq: int | None) -> Iterator[tuple]:
            cursor, prev_page_size = from_seq, 0
            while to_seq is None or cursor < to_seq:
                attempts = list(
                    call_with_retries(
                        self.source,
                        PAGE_ROUTE,
                        {"from": cursor, "limit": self.page_size},
                    )
                )
                events = get_json_field(attempts[-1].answer, "events", list)
                max_seq = _highest_seq(events, cursor)
                gave_up = events is None or (max_seq == cursor and to_seq is not None)
                yield from (
                    (cursor, gave_up, *attempt.as_row()) for attempt in attempts
                )
                if max_seq == cursor or (
                    to_seq is None and len(events) < prev_page_size
                ):
                    return
                cursor, prev_page_size = max_seq, len(events)

        return self._per_row(
            ranges_df.select("from_seq", "to_seq"),
            fetch_pages,
            "from_seq bigint, gave_up boolean",
        )

    def payloads(self, events_df: DataFrame) -> DataFrame:
        """Fetch the payload for each event. Returns one row per `attempt`, with the payload in `body` on success."""

        def fetch_payload(event_id: str, unit_id: int, seq: int) -> Iterator[tuple]:
            for attempt_no, attempt in enumerate(
                call_with_retries(self.source, PAYLOAD_ROUTE, {"event_id": event_id}),
                start=1,
            ):
                yield event_id, unit_id, seq, attempt_no, *attempt.as_row()

        prefix_schema = "event_id string, unit_id bigint, seq bigint, attempt int"
        return self._per_row(
            events_df.select("event_id", "unit_id", "seq"), fetch_payload, prefix_schema
        )

    def _per_row(
        self,
        df: DataFrame,
        fetch_fn: Callable[..., Iterator[tuple]],
        prefix_schema: str,
    ) -> DataFrame:
        arrow_schema = _arrow_schema(schema := f"{prefix_schema}, {CALL_SCHEMA}")

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = (
                result
                for batch in batches
                for row in batch.to_pylist()
                for result in fetch_fn(**row)
            )
            return (
                _to_record_batch(chunk, arrow_schema)
                for chunk in batched(results, _ROWS_PER_BATCH)
            )

        ship_library(df.sparkSession)
        return df.repartition(self.parallelism).mapInArrow(process_partition, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)
