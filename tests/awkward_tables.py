"""Small edge-case tables that satisfy only key constraints, with ties, nulls, hot keys, wrong types and malformed JSON.

All data, including the corrupted text, is synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from deedwatch.domain import (
    EVENT_TYPES,
    ID_KINDS,
    LEVEL_CODES,
    PERSON_CLASSES,
    STATUSES,
)
from tests.builders import NOW

HOT_UNIT = 7
UNITS = [-5, 0, *range(1, 60), 2**62]
SEQS = [-70, -64, -1, *range(0, 140), *range(192, 256), 256, 400, 2**62]
NUMBERS = [
    *(f"00{number}" for number in range(100, 112)),
    *[
        "",
        " ",
        "100",
        " 00100",
        "00100 ",
        "a,b",
        'q"uote',
        '""',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\",
        "NULL",
        "#",
    ],
    "￮" * 5,
    "\U0001f3e0" * 9,
]
CLASSES = [*PERSON_CLASSES, *PERSON_CLASSES[:2], "fysiskperson", "", None]
MUNICIPALITIES = ["0301", "0301", "4601", "301", "0301\n", "٠٣٠١", "", None]
JUNK_VALUES = [None, 5, -3, 1.5, 2.0, True, "x", "", "12", [], [1], {}, {"seq": 1}]
DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 1, 29, 30, 31, 60, 61, 24 * 60, 24 * 60 + 1, -1)
]

# These local times do not exist in New York because of the daylight saving transition.
DST_GAP_TIMES = [datetime(2025, 3, 9, 2, 30), datetime(2026, 3, 8, 2, 30)]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self) -> dict[str, list[dict]]:
        return {
            "feed_pages": [self.page(page_id) for page_id in self.ids(50)],
            "feed_events": [
                self.delivery(delivery_id) for delivery_id in self.ids(600)
            ],
            "event_ledger": [
                self.event() | {"seq": seq} for seq in self.random.sample(SEQS, 70)
            ],
            "unit_documents": [
                self.document(unit_id) for unit_id in self.random.sample(UNITS, 55)
            ],
            "unit_payloads": [self.fetched(event_index) for event_index in range(90)],
            "fetch_attempts": self.with_copies(
                [self.attempt(attempt_id) for attempt_id in self.ids(250)]
            ),
            "master_owners": self.with_copies(
                [self.master_owner() for _ in range(200)]
            ),
            "person_identities": [
                {"nr": self.nr(), "person_class": self.pick(CLASSES)} for _ in range(40)
            ],
            "sync_state": [
                {"state_key": key, "state_value": "+020"}
                for key in ("seq", "Seq", "", "kept")
            ],
            "state_changes": self.with_copies(
                [self.change(change_id) for change_id in self.ids(30)]
            ),
            "document_patches": self.with_copies(
                [self.patch(patch_id) for patch_id in self.ids(90)]
            ),
            "request_log": self.with_copies(
                [self.request(request_id) for request_id in self.ids(400)]
            ),
            "master_copies": self.master_copies(),
            "number_reviews": self.with_copies(
                [self.review(review_id) for review_id in self.ids(60)]
            ),
            "imported_documents": [self.document(unit_id) for unit_id in range(50, 75)],
        }

    def one_in(self, odds: int) -> bool:
        return self.random.randrange(odds) == 0

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-count, 3 * count), count)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )

    def unit(self, nullable: bool = True) -> int | None:
        return (
            None
            if nullable and self.one_in(12)
            else HOT_UNIT if self.one_in(3) else self.pick(UNITS)
        )

    def nr(self) -> str | None:
        return NUMBERS[0] if self.one_in(3) else self.pick([*NUMBERS, None])

    def event_id(self, index: int | None = None) -> str:
        index = (
            (0 if self.one_in(4) else self.random.randrange(110))
            if index is None
            else index
        )
        return {1: "", 2: " ", 3: "not an id"}.get(
            index, f"{index:08X}-abcd-4000-8000-{index:012x}"
        )

    def time(self) -> datetime:
        jitter = timedelta(
            microseconds=self.pick([0, 0, 0, 1, 120_000, 120_300, 7_000_000])
        )
        age = timedelta(
            days=self.pick([0, 0, 0, 1, 1, 20]),
            minutes=30 * self.random.randrange(-1, 6),
        )
        return NOW - age + jitter

    def mangled(self, value, odds: int):
        """Return `value` with fields randomly dropped or replaced by values of other types."""
        if self.one_in(odds):
            return self.pick(JUNK_VALUES)
        if isinstance(value, dict):
            return {
                name: self.mangled(field, odds)
                for name, field in value.items()
                if not self.one_in(odds)
            }
        return (
            [self.mangled(element, odds) for element in value]
            if isinstance(value, list)
            else value
        )

    def json_text(self, value, odds: int = 25) -> str | None:
        text = json.dumps(
            self.mangled(value, odds),
            default=datetime.isoformat,
            indent=self.pick([None, 1]),
        )
        malformed = [
            None,
            "",
            "null",
            f"[{text}]",
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"{text}]",
            "<html>",
        ]
        return self.pick(malformed) if self.one_in(7) else f" {text}\n"

    def event(self) -> dict:
        return {
            "seq": (
                None if self.one_in(15) else 30 if self.one_in(5) else self.pick(SEQS)
            ),
            "event_id": None if self.one_in(10) else self.event_id(),
            "tax_unit_id": None if self.one_in(2) else self.random.randrange(1500),
            "unit_id": self.unit(),
            "registered_at": (
                self.pick([None, *DST_GAP_TIMES]) if self.one_in(5) else self.time()
            ),
            "event_type": self.pick(
                [None, "NY", "slettet ", "ukjent", ""]
                if self.one_in(6)
                else EVENT_TYPES
            ),
            "municipality": self.pick(MUNICIPALITIES),
        }

    def page(self, page_id: int) -> dict:
        from_seq = self.random.randrange(15, 45)
        events = [
            self.event() | {"seq": from_seq + offset}
            for offset in range(self.random.randrange(4))
        ]
        return {
            "page_id": page_id,
            "received_at": self.time(),
            "from_seq": from_seq,
            "http_status": self.pick([500, None]) if self.one_in(8) else 200,
            "body": self.json_text(
                {"events": [*events, self.event()] if self.one_in(4) else events}
            ),
        }

    def delivery(self, delivery_id: int) -> dict:
        row = self.event() | {"delivery_id": delivery_id, "received_at": self.time()}
        return (
            row | {"registered_at": row["received_at"] - self.pick(DELAYS)}
            if self.one_in(2)
            else row
        )

    def owner(self) -> dict:
        person = {
            kind: self.nr()
            for kind in self.random.sample(ID_KINDS, self.pick([1, 1, 1, 2, 0]))
        }
        share = {
            "numerator": self.pick([1, 1, 1, 0, -1]),
            "denominator": self.pick([1, 2, 2, 3, 0]),
        }
        return {
            "person": person
            | {
                "unknown_owner": (
                    self.pick([True, "true", "TRUE", 1]) if self.one_in(8) else False
                )
            },
            "ownership": {
                "level": self.pick(["eiendomsrett"] * 8 + [*LEVEL_CODES, "Feste"]),
                "share": share,
            },
        }

    def some(self, factory) -> list:
        return [factory() for _ in range(self.pick([0, 1, 1, 2, 3]))]

    def payload(self, unit_id: int) -> str | None:
        def make_building() -> dict:
            return {
                "building_no": self.nr(),
                "dwellings": self.some(lambda: {"dwelling_no": self.nr()}),
            }

        parcel = {
            "municipality": self.pick(MUNICIPALITIES),
            "farm_no": 2**40,
            "holding_no": 2,
            "lease_no": None,
        }
        content = {
            "identifier": {
                "tax_unit_id": 9,
                "unit_id": self.pick([unit_id, unit_id, 3]),
            },
            "event_id": self.event_id(),
            "owner_missing": self.one_in(4),
            "wealth": {"asset_type": self.pick(["farm", "commercial"])},
            "property": {"parcel": parcel, "buildings": self.some(make_building)},
            "owners": (
                [self.owner() for _ in range(90)]
                if self.one_in(15)
                else self.some(self.owner)
            ),
            "Notes": [[{"by": "Åse"}]],
        }
        return self.json_text(content)

    def document(self, unit_id: int) -> dict:
        return self.event() | {
            "unit_id": unit_id,
            "seq": self.pick(SEQS),
            "event_type": self.pick(EVENT_TYPES),
            "payload": self.payload(unit_id),
            "status": self.pick([*STATUSES, *STATUSES[:2], *STATUSES[:2], "feil"]),
            "remark": self.pick([None, "", "checked"]),
            "updated_at": self.time(),
        }

    def fetched(self, event_index: int) -> dict:
        unit_id = self.unit(nullable=False)
        version = {
            "event_id": self.event_id(event_index),
            "unit_id": unit_id,
            "seq": self.pick(SEQS[::12]),
        }
        return version | {"fetched_at": self.time(), "payload": self.payload(unit_id)}

    def attempt(self, attempt_id: int) -> dict:
        return {
            "attempt_id": attempt_id,
            "event_id": self.event_id(),
            "unit_id": self.unit(nullable=False),
            "attempt": self.pick([0, 1, 1, 2, 2, 3, 4]),
            "started_at": self.time(),
            "http_status": self.pick([200, 200, 403, 404, 500, None]),
            "body": self.json_text(
                {"code": self.pick(["FFE-005", "FFE-007", "ffe-007"])}, odds=10
            ),
            "message": self.pick([None, "", "refused"]),
        }

    def master_owner(self) -> dict:
        level_code = self.pick([18] * 6 + [17, 19, 23, None])
        return {
            "unit_id": self.unit(),
            "owner_class": self.pick(CLASSES),
            "level_code": level_code,
            "nr": self.nr(),
        }

    def master_copies(self) -> list[dict]:
        owners = [self.master_owner() for _ in range(250)]
        snapshots = [self.random.sample(owners, 200) for _ in range(3)]
        snapshots.insert(1, [{"level_code": 17}])
        timestamps = [
            DST_GAP_TIMES[0],
            NOW - timedelta(microseconds=1),
            NOW,
            DST_GAP_TIMES[1],
        ]
        return self.with_copies(
            [
                row | {"copied_at": ts}
                for ts, rows in zip(timestamps, snapshots)
                for row in rows
            ]
        )

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "reviewed_at": self.time(),
            "master_nr": self.nr(),
            "current_nr": self.nr(),
        }

    def change(self, change_id: int) -> dict:
        return {
            "change_id": change_id,
            "changed_at": self.time(),
            "change_kind": self.pick(["set", "set", "delete", "SET", None]),
            "state_key": self.pick(["seq", "Seq", "", " seq", "new", None]),
            "state_value": self.pick(["1", "2", "", None]),
        }

    def patch(self, patch_id: int) -> dict:
        return {
            "patch_id": patch_id,
            "patched_at": self.time(),
            "unit_id": self.unit(),
            "patch_kind": self.pick(
                ["set_status", "set_status", "set_remark", "other", None]
            ),
            "new_value": self.pick([*STATUSES, "feil", "", None]),
        }

    def request(self, request_id: int) -> dict:
        numbers = [
            None,
            None,
            "1",
            "5",
            "+030",
            "139",
            "0",
            "-0",
            "",
            " 5",
            "5\n",
            "5.0",
            "٥",
        ]
        int_boundaries = [
            str(2**bits - offset) for bits in (31, 63) for offset in (0, 1)
        ]
        dates = [
            "2026-03-01",
            "2026-03-02",
            "2024-02-29",
            "2025-02-29",
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
        ]
        return {
            "request_id": request_id,
            "started_at": self.pick(DST_GAP_TIMES) if self.one_in(20) else self.time(),
            "service": self.pick(["feed", "feed", "payload", "Feed"]),
            "http_method": self.pick(["GET", "get"]),
            "route": self.pick(
                ["/events", "/events", "/events/start", "/payload", "/Events"]
            ),
            "param_from": self.pick(numbers[:6] * 2 + numbers + int_boundaries),
            "param_limit": self.pick(numbers[:6] * 2 + numbers + int_boundaries),
            "param_date": self.pick(
                [*dates, None, "", "2026-3-1", "2026-03-01\n", "2026-03-01T00:00"]
            ),
            "param_event_id": (
                self.pick([None, "\t\n", "  ", "​"])
                if self.one_in(4)
                else self.event_id()
            ),
            "http_status": self.pick([200, 200, 499, 500, 503, None]),
            "error_class": self.pick([None, "", "Timeout"]),
            "duration_ms": self.pick(
                [
                    None,
                    -1.0,
                    -0.0,
                    100.0,
                    1000.0,
                    1000.5,
                    7.25,
                    float("nan"),
                    float("inf"),
                ]
            ),
        }
