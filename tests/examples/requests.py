"""Examples for the request log jobs. The malformed parameters are synthetic."""

from tests.builders import NOW, request_log_row, fetched, minutes_from_now
from tests.examples import Example

PARAMETERS = Example(
    {
        "request_log": [
            *[request_log_row(1, param_from="+007")] * 2,
            request_log_row(2, param_from="5\n", param_limit="0"),
            request_log_row(3, param_limit="0"),
            request_log_row(4, param_limit=str(2**31)),
            request_log_row(5, "/payload", param_event_id="\t\xa0"),
            request_log_row(6, "/payload", 404, param_event_id="event-1"),
            request_log_row(7, "/payload", param_event_id="EVENT-1"),
        ],
        "unit_payloads": [fetched(1, None, unit_id=8)],
    },
    {
        "page_request_validation": [
            (1, 7, 10, None, None),
            (2, None, None, "param_from", "must be a valid integer"),
            (3, None, None, "param_limit", "must be > 0"),
            (4, None, None, "param_limit", "must be a valid integer"),
        ],
        "payload_request_validation": [
            (5, "rejected", None),
            (6, "found", 8),
            (7, "not_found", None),
        ],
    },
)

TIMINGS = Example(
    {
        "request_log": [
            *[request_log_row(1, duration_ms=100, error_class="ignored")] * 2,
            request_log_row(
                2, http_status=None, duration_ms=200, error_class="Timeout"
            ),
            request_log_row(
                3, http_status=503, duration_ms=600, started_at=minutes_from_now(1)
            ),
            request_log_row(
                4, http_status=503, duration_ms=-1, started_at=minutes_from_now(2)
            ),
            request_log_row(5, duration_ms=5100, started_at=minutes_from_now(3)),
        ]
    },
    {
        "latency_percentiles": [("/events", 4, 400.0, 3750.0, 4425.0, 4965.0)],
        "latency_slo_histogram": [
            ("feed", "GET", "200", "", 2, 5200.0, 5100.0, 1, 1, 1, 1, 1),
            ("feed", "GET", "IO_ERROR", "Timeout", 1, 200.0, 200.0, 0, 1, 1, 1, 1),
            ("feed", "GET", "503", "", 1, 600.0, 600.0, 0, 0, 1, 1, 1),
        ],
        "service_outage_periods": [
            (2, "feed", NOW, minutes_from_now(2), minutes_from_now(3), 3)
        ],
        "request_concurrency": [("feed", NOW, 4, 2, 0)],
    },
)
