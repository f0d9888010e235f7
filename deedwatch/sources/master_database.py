"""Partitioned JDBC reads from the master register's database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MasterDatabase:
    """JDBC reader for the two views that the master register exposes.

    `connections` is the number of range partitions per view, and therefore the maximum number of concurrent
    sessions per read. `properties` are passed to the JDBC connection and contain the credentials.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    owners_view: str = "master_owners"
    identities_view: str = "person_identities"
    connections: int = 8
    fetch_size: int = 10_000

    def owners(
        self, spark: SparkSession, known_units: DataFrame | None = None
    ) -> DataFrame:
        """Read the owners view, range-partitioned by `unit_id`. Filters and projections are pushed down.

        IDs are skewed, so partition bounds are quantiles of the `known_units` from an earlier snapshot. If there
        are none, equal-width ranges are used.
        """
        bounds = (
            []
            if known_units is None
            else _compute_partition_bounds(known_units, "unit_id", self.connections)
        )
        owners_df = self._in_ranges(
            spark, self.owners_view, "unit_id", bounds or self._equal_widths(spark)
        )
        return owners_df.selectExpr(
            "bigint(unit_id) AS unit_id",
            "owner_class",
            "level_code",
            "string(nr) AS nr",
        )

    def identities(self, spark: SparkSession, known_numbers: DataFrame) -> DataFrame:
        """Read the identities view, range-partitioned by `nr` using quantiles of `known_numbers`."""
        bounds = [
            f"'{bound}'"
            for bound in _compute_string_partition_bounds(
                known_numbers, self.connections
            )
        ]
        identities_df = self._in_ranges(spark, self.identities_view, "nr", bounds)
        return identities_df.selectExpr(
            "string(nr) AS nr", "string(person_class) AS person_class"
        )

    def _in_ranges(
        self, spark: SparkSession, view: str, column: str, bounds: Sequence[int | str]
    ) -> DataFrame:
        """Read one partition per range. The predicates cover all values and null, so `bounds` only affect skew."""
        if not bounds:
            return spark.read.jdbc(self.url, view, properties=self._options())
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return spark.read.jdbc(
            self.url, view, predicates=predicates, properties=self._options()
        )

    def _equal_widths(self, spark: SparkSession) -> list[int]:
        query = f"(SELECT MIN(unit_id) AS low, MAX(unit_id) AS high FROM {self.owners_view}) bounds"
        low, high = (
            int(bound or 0)
            for bound in spark.read.jdbc(
                self.url, query, properties=self._options()
            ).first()
        )
        return sorted(
            {
                low + (high - low) * i // self.connections
                for i in range(1, self.connections)
            }
        )

    def _options(self) -> dict[str, str]:
        return {"fetchsize": str(self.fetch_size), **self.properties}


def _compute_partition_bounds(
    df: DataFrame, column: str, n_partitions: int
) -> list[int]:
    quantiles = df.approxQuantile(
        column, [i / n_partitions for i in range(n_partitions)], 0.1 / n_partitions
    )
    return sorted(set(map(int, quantiles[1:])))


def _compute_string_partition_bounds(
    numbers_df: DataFrame, n_partitions: int, width: int = 12
) -> list[str]:
    """Return digit strings that split the distinct `nr` values into roughly equal lexicographic ranges."""
    leading_digits = F.rpad(F.regexp_extract("nr", "^[0-9]*", 0), width, "0").cast(
        "double"
    )
    prefixes_df = numbers_df.select(leading_digits.alias("place")).distinct()
    return [
        f"{bound:0{width}d}"
        for bound in _compute_partition_bounds(prefixes_df, "place", n_partitions)
    ]
