"""Domain constants for the source and master registers, and operational limits for the sync."""

from datetime import datetime, timedelta

# Event types, as emitted by the source register.
NEW = "ny"
CHANGED = "endret"
REMOVED = "slettet"
EVENT_TYPES = (NEW, CHANGED, REMOVED)
UNKNOWN_TYPE = "ukjent"

# Document statuses, as they are stored.
DUE = "KREVER_SYNKRONISERING"
SYNCED = "SYNKRONISERT"
FAILED = "FEIL"
DELETED = "SLETTET"
STATUSES = (DUE, SYNCED, FAILED, DELETED)

# Error remarks recorded on a document whose payload could not be fetched.
NO_EVENT_ID_REMARK = "Mangler hendelseId"
UNKNOWN_ERROR_REMARK = "Ukjent feil"

# Maps source ownership levels (freehold, leasehold, three sublease levels) to master register codes.
LEVEL_CODES = {
    "eiendomsrett": 18,
    "feste": 19,
    "framfeste1": 20,
    "framfeste2": 21,
    "framfeste3": 22,
}
FREEHOLD = LEVEL_CODES["eiendomsrett"]

# Owner identifier types, in priority order. The master register never stores serial numbers.
SERIAL_NO = "serial_no"
ID_KINDS = ("national_id", "temp_id", "org_id", SERIAL_NO)

# Person classes in the master register: natural, legal and other.
OTHER_PERSON = "AnnenPerson"
PERSON_CLASSES = ("FysiskPerson", "JuridiskPerson", OTHER_PERSON)

# Drift directions, from the master register's perspective.
MISSING = "missing"
EXTRA = "extra"

# Source API responses: the success status, and the non-retryable error code for each HTTP status.
HTTP_OK = 200
NON_RETRYABLE_ERRORS = {403: "FFE-005", 404: "FFE-007"}

# Source API endpoints.
PAGE_ROUTE = "/events"
START_ROUTE = "/events/start"
PAYLOAD_ROUTE = "/payload"

# A request is attempted up to three times, with these backoff delays before the second and third attempts.
BACKOFF_SECONDS = (4, 8)
MAX_ATTEMPTS = len(BACKOFF_SECONDS) + 1

# Resetting the store increments this counter, which restarts every stream from the beginning.
GENERATION = "generation"

CURSOR_KEY = "seq"
FIRST_CURSOR = 1
PAGE_SIZE = 1000
PARALLEL_CALLS = 10
POLL_INTERVAL_SECONDS = 60
GRACE_PERIOD = timedelta(days=1)

# Jobs never read the system clock, so runs are reproducible. This is the default when a caller omits `now`;
# the CLI passes the current time instead.
DEFAULT_NOW = datetime(2026, 3, 1, 12)
