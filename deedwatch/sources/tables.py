"""Schemas of the landing tables. Each table is a Parquet file or directory at `<data_dir>/<name>.parquet`."""

EVENT_SCHEMA = (
    "seq bigint, event_id string, tax_unit_id bigint, unit_id bigint, registered_at timestamp_ntz,"
    " event_type string, municipality string"
)

_DOCUMENT_SCHEMA = (
    "unit_id bigint, seq bigint, event_id string, tax_unit_id bigint, registered_at timestamp_ntz,"
    " event_type string, municipality string, payload string, status string, remark string, updated_at timestamp_ntz"
)
_MASTER_OWNER_SCHEMA = (
    "unit_id bigint, owner_class string, level_code decimal(5,0), nr string"
)

SCHEMAS = {
    "feed_pages": "page_id bigint, received_at timestamp_ntz, from_seq bigint, http_status int, body string",
    "feed_events": f"delivery_id bigint, received_at timestamp_ntz, {EVENT_SCHEMA}",
    "event_ledger": EVENT_SCHEMA,
    "unit_documents": _DOCUMENT_SCHEMA,
    "imported_documents": _DOCUMENT_SCHEMA,
    "unit_payloads": "event_id string, unit_id bigint, seq bigint, fetched_at timestamp_ntz, payload string",
    "fetch_attempts": (
        "attempt_id bigint, event_id string, unit_id bigint, attempt int, started_at timestamp_ntz,"
        " http_status int, body string, message string"
    ),
    "master_owners": _MASTER_OWNER_SCHEMA,
    "master_copies": f"{_MASTER_OWNER_SCHEMA}, copied_at timestamp_ntz",
    "number_reviews": "review_id bigint, reviewed_at timestamp_ntz, master_nr string, current_nr string",
    "person_identities": "nr string, person_class string",
    "sync_state": "state_key string, state_value string",
    "state_changes": (
        "change_id bigint, changed_at timestamp_ntz, change_kind string, state_key string, state_value string"
    ),
    "document_patches": (
        "patch_id bigint, patched_at timestamp_ntz, unit_id bigint, patch_kind string, new_value string"
    ),
    "request_log": (
        "request_id bigint, started_at timestamp_ntz, service string, http_method string, route string,"
        " param_from string, param_limit string, param_date string, param_event_id string,"
        " http_status int, error_class string, duration_ms double"
    ),
}

# Tables whose merge key is their first column, which is never null.
TABLES_WITH_NON_NULL_KEY = {"unit_documents", "sync_state"}


def get_column_names(table: str) -> list[str]:
    """Return the column names of a landing table, in schema order."""
    return [column_ddl.split()[0] for column_ddl in SCHEMAS[table].split(", ")]


def landed_path(data_dir: str, table: str) -> str:
    """Return the path of a landing table."""
    return f"{data_dir}/{table}.parquet"


EVENT_COLUMNS = get_column_names("event_ledger")
DOCUMENT_COLUMNS = get_column_names("unit_documents")
