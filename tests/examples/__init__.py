"""Small synthetic inputs with expected results computed by hand from each job's rules."""

from typing import NamedTuple


class Example(NamedTuple):
    """Landed input `tables` and the `expected` output rows, keyed by job name. Row order is ignored."""

    tables: dict[str, list[dict]]
    expected: dict[str, list[tuple]]
