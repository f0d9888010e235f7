from datetime import date

from pyspark.sql import functions as F

from deedwatch.operators.validation import custom_rule
from deedwatch.plans.quality.requests import start_request_validation
from deedwatch.plans.quality.tables import event_contract_check
from tests.builders import deliveries, event


def test_request_validation_applies_built_in_and_custom_rules(site):
    dates = ["2026-03-01", "2026-03-02", "1999-12-31", "2026-3-1", None]
    site.land(
        request_log=[
            {"request_id": n, "route": "/events/start", "param_date": d}
            for n, d in enumerate(dates)
        ]
    )
    site.run(
        start_request_validation,
        extra_rules=[custom_rule(lambda day: F.year(day) >= 2000, "is too early")],
    )
    assert site.table("accepted_start_requests", "start_date") == [date(2026, 3, 1)]
    assert site.table("rejected_start_requests", "request_id", "problem") == [
        (1, "cannot be in the future"),
        (2, "is too early"),
        (3, "must use ISO format YYYY-MM-DD"),
        (4, "must be provided"),
    ]


def test_malformed_delivery_is_quarantined_once_with_all_violations(site):
    site.land(
        feed_events=deliveries(event(1, event_id=None), event(2, municipality="301"))
    ).run(event_contract_check)
    assert site.table("clean_deliveries", "seq") == [1]
    assert site.table("malformed_deliveries", "seq", "failures.bad_field") == [
        (2, ["municipality", "event_id"])
    ]
