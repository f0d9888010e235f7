"""Examples for owners, payload versions and parcels. The malformed payloads are synthetic."""

import json

from deedwatch.domain import DELETED
from tests.builders import (
    NOW,
    deliveries,
    document,
    event,
    fetched,
    master,
    minutes_from_now,
    owner,
    payload,
)
from tests.examples import Example


def _owner_with_share(nr, numerator, denominator, **options):
    entry = owner(nr, **options)
    return entry | {
        "ownership": entry["ownership"]
        | {"share": {"numerator": numerator, "denominator": denominator}}
    }


OWNERS = Example(
    {
        "unit_documents": [
            document(
                1,
                _owner_with_share("a", 1, 3),
                _owner_with_share("b", 2, 3),
                _owner_with_share("a", 1, 2, level="feste"),
                municipality="4601",
            ),
            document(2, *[_owner_with_share("a", 1, 1)] * 2, municipality="0301"),
            document(
                3,
                owner("7", kind="serial_no"),
                owner("c", "Feste"),
                None,
                owner(True, kind="unknown_owner"),
            ),
            document(4, owner("a"), status=DELETED),
            document(5),
            document(6, payload=None),
            document(7, payload="[]"),
            document(8, payload='{"owners": {}}'),
        ]
    },
    {
        "owner_portfolios": [("a", 2, 2, 1, 2, "0301"), ("b", 1, 1, 0, 1, "4601")],
        "owner_exclusions": [
            *(
                (3, reason, 1)
                for reason in (
                    "serial_no",
                    "unknown_level",
                    "no_identifier",
                    "unknown_owner",
                )
            ),
            (5, "no_owners", 0),
            (6, "no_payload", 0),
            (7, "unreadable", 0),
            (8, "no_owner_list", 0),
        ],
        "ownership_share_check": [
            (1, 18, 2, 0, 1.0, "whole"),
            (1, 19, 1, 0, 0.5, "under"),
            (2, 18, 2, 0, 2.0, "over"),
            (3, 18, 2, 2, 0.0, "incomplete"),
        ],
    },
)

VERSIONS = Example(
    {
        "unit_payloads": [
            fetched(
                10, payload(owner("a"), owner("b")), fetched_at=minutes_from_now(-5)
            ),
            fetched(
                20,
                payload(owner("b"), owner("a"), owner("a")),
                fetched_at=minutes_from_now(-50),
            ),
            fetched(25, "cut off", fetched_at=minutes_from_now(-5)),
            fetched(
                30, payload(owner("b"), owner("c")), fetched_at=minutes_from_now(1)
            ),
            fetched(40, payload(owner("a")), fetched_at=minutes_from_now(2)),
            fetched(50, payload(), unit_id=2),
        ],
        "master_owners": [
            master(1, "a"),
            master(1, "b"),
            master(1, "c", level_code=17),
        ],
        "feed_events": deliveries(
            event(26), event(None, unit_id=2), event(3, unit_id=3)
        ),
    },
    {
        "ownership_history": [
            (1, "a", 18, 1, 10, 30, 2),
            (1, "a", 18, 4, 40, None, 1),
            (1, "b", 18, 1, 10, 40, 3),
            (1, "c", 18, 3, 30, 40, 1),
        ],
        "ownership_transfers": [
            ("event-30", 1, 30, 20, ["c"], ["a"], 1),
            ("event-40", 1, 40, 30, ["a"], ["b", "c"], 0),
        ],
        "master_version_match": [(1, 4, 20, 2), (2, 1, 50, 0)],
        "payload_as_of_delivery": [
            (1, 1, "event-25", 25, minutes_from_now(-5), True),
            (2, 2, "event-50", 50, NOW, None),
            (3, 3, None, None, None, None),
        ],
    },
)

_DEEPLY_NESTED_JSON = '{"d":' * 20 + "null" + "}" * 20
PAYLOADS = Example(
    {
        "unit_payloads": [
            fetched(1, '{"owners": [1, 2.5, null], "owner_missing": "true"}'),
            fetched(
                2,
                '{"owners": [3], "owner_missing": 0, "owner_missing": false}',
                fetched_at=minutes_from_now(-1),
            ),
            fetched(
                3, '{"property": {"parcel": {"municipality": 301, "farm_no": "7"}}}'
            ),
            fetched(4, '{},"deedwatch_end_of_text"'),
            fetched(5, _DEEPLY_NESTED_JSON),
        ]
    },
    {
        "payload_decode": [
            ("event-1", 1, True, *[None] * 9, 3),
            ("event-2", 1, True, *[None] * 7, False, None, 1),
            ("event-3", 1, True, None, "301", *[None] * 8),
            ("event-4", 1, False, *[None] * 10),
            ("event-5", 1, True, *[None] * 10),
        ],
        "payload_schema_profile": [
            ("$.owners", "array", 2, 2, minutes_from_now(-1)),
            ("$.owners[]", "number", 3, 2, minutes_from_now(-1)),
            ("$.owners[]", "null", 1, 1, NOW),
            ("$.owner_missing", "string", 1, 1, NOW),
            ("$.owner_missing", "boolean", 1, 1, minutes_from_now(-1)),
            ("$.property", "object", 1, 1, NOW),
            ("$.property.parcel", "object", 1, 1, NOW),
            ("$.property.parcel.municipality", "number", 1, 1, NOW),
            ("$.property.parcel.farm_no", "string", 1, 1, NOW),
            *(
                ("$" + ".d" * depth, "object" if depth < 20 else "null", 1, 1, NOW)
                for depth in range(1, 21)
            ),
        ],
    },
)


def _parcel_document(unit_id, buildings=(), status="SYNKRONISERT", **parcel):
    property_fields = {
        "parcel": {"municipality": "0301", "farm_no": 1, "holding_no": 0} | parcel,
        "buildings": buildings,
    }
    return document(
        unit_id, payload=json.dumps({"property": property_fields}), status=status
    )


PARCELS = Example(
    {
        "unit_documents": [
            _parcel_document(1, status=DELETED, buildings=[{}]),
            _parcel_document(
                2,
                buildings=[
                    {"building_no": "b1", "dwellings": [{"dwelling_no": "H1"}, {}]},
                    {"building_no": "b2"},
                ],
            ),
            _parcel_document(3, lease_no=0),
            _parcel_document(4, farm_no=None),
        ],
        "imported_documents": [
            _parcel_document(1),
            _parcel_document(5, lease_no="9"),
            _parcel_document(6, farm_no=None),
        ],
    },
    {
        "duplicate_parcels": [
            (2, "0301", 1, 0, None, None, 2, 2),
            (5, "0301", 1, 0, None, None, 2, 2),
        ],
        "dwellings_flatten": [
            (2, 0, 0, None, "b1", "H1"),
            (2, 0, 1, None, "b1", None),
            (2, 1, None, None, "b2", None),
        ],
    },
)
