"""Examples for drift, renumbering and master register snapshots. The owner numbers are synthetic."""

from deedwatch.domain import DELETED, FAILED
from tests.builders import NOW, document, identity, master, minutes_from_now, owner
from tests.examples import Example

NATURAL, LEGAL = "FysiskPerson", "JuridiskPerson"

DRIFT = Example(
    {
        "unit_documents": [
            document(1, owner("12345"), municipality="0301"),
            document(2, owner("agreed"), municipality="0301"),
            document(
                3, owner("lessee", level="feste"), updated_at=minutes_from_now(-90)
            ),
            document(4, status=DELETED),
            document(5, owner("12345"), status=FAILED),
        ],
        "master_owners": [
            master(1, "12354"),
            master(2, "agreed", owner_class=LEGAL),
            master(3, "lessee"),
            master(4, "12354"),
            master(9, None),
        ],
        "person_identities": [
            *map(identity, ["12345", "12345", "agreed", "lessee"]),
            identity("lessee", LEGAL),
        ],
    },
    {
        "drift_causes": [
            (1, "12345", 18, "missing", "owner_replaced"),
            (1, "12354", 18, "extra", "owner_replaced"),
            (3, "lessee", 19, "missing", "level_differs"),
            (3, "lessee", 18, "extra", "level_differs"),
            (4, "12354", 18, "extra", "deleted"),
            (5, "12345", 18, "missing", "not_synced"),
            (9, None, 18, "extra", "no_document"),
        ],
        "drift_counts": [
            ("missing", NATURAL, 18, 2, 2, 2),
            ("extra", None, 18, 3, 3, 3),
            *(
                ("missing", person_class, 19, 1, 0, 0)
                for person_class in (NATURAL, LEGAL)
            ),
            *(
                ("extra", person_class, 18, 1, 0, 0)
                for person_class in (NATURAL, LEGAL)
            ),
        ],
        "drift_by_municipality": [
            (None, 2, 2, 1, 1, 1.0, 1),
            ("0301", 2, 1, 1, 1, 0.5, 2),
        ],
        "drift_grace_sweep": [
            *(
                (hours, *counts)
                for hours in (0, 1)
                for counts in [("missing", 4, 3), ("extra", 5, 4)]
            ),
            *(
                (hours, *counts)
                for hours in (6, 24)
                for counts in [("missing", 2, 2), ("extra", 3, 3)]
            ),
            *(
                (hours, *counts)
                for hours in (72, 168, 720)
                for counts in [("missing", 0, 0), ("extra", 1, 1)]
            ),
        ],
        "drift_near_matches": [(1, 18, "12345", "12354", 2)],
        "drift_top_owners": [("12345", 1, 2, 2, 0), ("12354", 2, 2, 0, 2)],
        "identity_snapshot": [
            ("12345", NATURAL),
            ("agreed", NATURAL),
            ("lessee", NATURAL),
            ("lessee", LEGAL),
        ],
        "identity_reference_check": [
            ("12354", "unlisted", [], 2),
            ("agreed", "class_differs", [NATURAL], 1),
            ("lessee", "several_classes", [NATURAL, LEGAL], 1),
        ],
        "co_ownership_groups": [(1, 1, 2), (4, 1, 2), (2, 2, 1), (3, 3, 1), (9, 9, 1)],
    },
)

_DRIFT_FINDINGS = [
    ("old", "new"),
    ("older", "new"),
    ("oldest", "old"),
    ("doubted", "new"),
    ("doubted", None),
]
RENUMBERING = Example(
    {
        "unit_documents": [document(1, owner("new")), document(2, owner("new"))],
        "master_owners": [
            *(master(1, nr) for nr in ("old", "older", "oldest", "doubted")),
            *(master(2, nr) for nr in ("new", "old")),
            master(2, "older", level_code=19),
        ],
        "person_identities": [identity("new"), identity("new", LEGAL)],
        "number_reviews": [
            {
                "review_id": review_id,
                "reviewed_at": minutes_from_now(-review_id),
                "master_nr": master_nr,
                "current_nr": current_nr,
            }
            for review_id, (master_nr, current_nr) in enumerate(_DRIFT_FINDINGS)
        ],
    },
    {
        "drift_renumbering": [
            (1, "new", 18, "missing", True, "old"),
            (1, "old", 18, "extra", True, "new"),
            (1, "older", 18, "extra", True, "new"),
            (1, "oldest", 18, "extra", False, None),
            (1, "doubted", 18, "extra", False, None),
            (2, "old", 18, "extra", True, "new"),
            (2, "older", 19, "extra", False, None),
        ]
    },
)

_IDENTITY_SNAPSHOTS = {
    minutes_from_now(-2): ["listed"],
    minutes_from_now(-1): ["unlisted", None, None],
    NOW: ["listed", "unlisted"],
}
SNAPSHOTS = Example(
    {
        "unit_documents": [document(1, owner("listed"), owner("unlisted"))],
        "person_identities": [identity("listed"), identity("listed", LEGAL)],
        "master_copies": [
            master(1, nr, copied_at=copied_at)
            for copied_at, owner_nrs in _IDENTITY_SNAPSHOTS.items()
            for nr in owner_nrs
        ],
    },
    {
        "master_incremental_refresh": [
            (minutes_from_now(-1), 1, "listed", 18, "removed", "opened", "missing"),
            (minutes_from_now(-1), 1, "unlisted", 18, "added", "none", None),
            (minutes_from_now(-1), 1, None, 18, "added", "opened", "extra"),
            (NOW, 1, "listed", 18, "added", "closed", "missing"),
            (NOW, 1, None, 18, "removed", "closed", "extra"),
        ]
    },
)
