"""Row and table builders for tests. All numbers, IDs and texts are synthetic."""

import json
from collections import Counter
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from deedwatch.domain import CHANGED, DEFAULT_NOW, SYNCED
from deedwatch.sources.store import Store
from deedwatch.sources.tables import SCHEMAS, landed_path

NOW = DEFAULT_NOW
LONG_AGO = NOW - timedelta(days=2)

# Disable auto-broadcast joins and AQE partition coalescing, and use a time zone with daylight saving time.
NO_BROADCAST_OR_COALESCE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


class Site:
    """A test environment with a landing directory and a store directory."""

    def __init__(self, spark: SparkSession, folder: Path, without: Sequence[str] = ()):
        self.spark = spark
        self.data_dir = str(folder / "landed")
        self.store_dir = str(folder / "store")
        self._n_files = 0
        for table in SCHEMAS.keys() - without:
            Path(landed_path(self.data_dir, table)).mkdir(parents=True)

    def land(self, **tables: list[dict]) -> "Site":
        """Append one Parquet file to each given table. Missing columns are written as null."""
        for table, rows in tables.items():
            self._n_files += 1
            schema = to_arrow_schema(DataType.fromDDL(SCHEMAS[table]))
            path = f"{landed_path(self.data_dir, table)}/{self._n_files}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, schema), path)
        return self

    def run(self, job, **kwargs) -> DataFrame:
        return job(self.spark, self.data_dir, self.store_dir, **kwargs)

    @property
    def store(self) -> Store:
        """A new Store instance that reads the current persisted state."""
        return Store(self.spark, self.data_dir, self.store_dir)

    def table(self, name: str, *columns: str) -> list:
        return collect_sorted_rows(self.store.read(name), *columns)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if there is only one column."""
    selected_df = df.select(*columns or "*")
    return [
        tuple(row) if len(row) > 1 else row[0]
        for row in selected_df.orderBy(selected_df.columns).collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset so comparisons ignore row order and floating-point rounding errors."""

    def normalize(value):
        if isinstance(value, float):
            return f"{value + 0.0:.9g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landed table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(landed_path(data_dir, table))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def minutes_from_now(minutes: float) -> datetime:
    return NOW + timedelta(minutes=minutes)


def event(seq, unit_id=1, event_type=CHANGED, **columns) -> dict:
    return {
        "seq": seq,
        "event_id": f"event-{seq}",
        "unit_id": unit_id,
        "event_type": event_type,
        **columns,
    }


def deliveries(*events: dict, first_id: int = 1) -> list[dict]:
    return [
        {"delivery_id": delivery_id, "received_at": NOW, **row}
        for delivery_id, row in enumerate(events, first_id)
    ]


def page(page_id, *events: dict, from_seq=1, **columns) -> dict:
    body = json.dumps({"events": events})
    return {
        "page_id": page_id,
        "received_at": NOW,
        "from_seq": from_seq,
        "http_status": 200,
        "body": body,
        **columns,
    }


def cursor_rows(value) -> list[dict]:
    return [{"state_key": "seq", "state_value": str(value)}]


def owner(nr, level="eiendomsrett", kind="national_id") -> dict:
    return {"person": {kind: nr}, "ownership": {"level": level}}


def payload(*owners: dict) -> str:
    return json.dumps({"owners": owners})


def document(unit_id, *owners: dict, seq=None, **columns) -> dict:
    defaults = {"payload": payload(*owners), "status": SYNCED, "updated_at": LONG_AGO}
    return event(unit_id if seq is None else seq, unit_id) | defaults | columns


def attempt(attempt_id, seq, http_status=200, number=1, **columns) -> dict:
    attempt_fields = {
        "attempt_id": attempt_id,
        "attempt": number,
        "started_at": NOW,
        "http_status": http_status,
    }
    return event(seq) | attempt_fields | columns


def fetched(seq, raw_payload, unit_id=1, **columns) -> dict:
    return event(seq, unit_id) | {"fetched_at": NOW, "payload": raw_payload} | columns


def master(unit_id, nr, level_code=18, **columns) -> dict:
    return {"unit_id": unit_id, "nr": nr, "level_code": level_code, **columns}


def identity(nr, person_class="FysiskPerson") -> dict:
    return {"nr": nr, "person_class": person_class}


def request_log_row(request_id, route="/events", http_status=200, **columns) -> dict:
    defaults = {"started_at": NOW, "service": "feed", "http_method": "GET"}
    return (
        {"request_id": request_id, "route": route, "http_status": http_status}
        | defaults
        | columns
    )
