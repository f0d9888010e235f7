"""Rule-based validation and parsing of DataFrame columns.

    validate(requests, [Field("param_limit", [integer("int"), positive(), default(10)], into="page_limit")])

Rules compile to plain column expressions. Nulls pass every rule except `required`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.functions.text import has_content, full_match, parse_date, parse_integer


@dataclass(frozen=True)
class Rule:
    """A rule that reports `problem` when `fails` is true and passes the result of `convert` to the next rule."""

    problem: str
    fails: Callable[[Column], Column]
    convert: Callable[[Column], Column] = lambda value: value


@dataclass(frozen=True)
class Field:
    """The ordered rules for one column. `into` is the optional output column for the converted value."""

    column: str
    rules: Sequence[Rule]
    into: str | None = None

    def evaluate(self) -> tuple[Column, Column]:
        """Return the converted value and the first failure as (bad_field, bad_value, problem), null if valid."""
        value, problems = F.col(self.column), []
        for rule in self.rules:
            problems.append(F.when(rule.fails(value), rule.problem))
            value = rule.convert(value)
        problem = F.coalesce(*problems)
        failure = F.struct(
            F.lit(self.column).alias("bad_field"),
            F.col(self.column).cast("string").alias("bad_value"),
            problem.alias("problem"),
        )
        return value, F.when(problem.isNotNull(), failure)


def custom_rule(predicate: Callable[[Column], Column], problem: str) -> Rule:
    """Require non-null values to satisfy `predicate`."""
    return Rule(problem, lambda value: value.isNotNull() & ~predicate(value))


def required(problem: str = "must be provided") -> Rule:
    """Require a non-null value."""
    return Rule(problem, lambda value: value.isNull())


def default(fallback: Any) -> Rule:
    """Replace nulls with `fallback`."""
    return Rule(
        "", lambda value: F.lit(False), lambda value: F.coalesce(value, F.lit(fallback))
    )


def parse_rule(parse: Callable[[Column], Column], problem: str) -> Rule:
    """Validate and convert the value with `parse`, which must return null for invalid input."""
    return Rule(problem, lambda value: value.isNotNull() & parse(value).isNull(), parse)


def integer(
    data_type: str = "bigint", problem: str = "must be a valid integer"
) -> Rule:
    """Parse the string as an integer, which must fit in `data_type`."""
    return parse_rule(lambda text: parse_integer(text, data_type), problem)


def iso_date(problem: str = "must use ISO format YYYY-MM-DD") -> Rule:
    """Parse the string as an ISO date."""
    return parse_rule(parse_date, problem)


def in_range(min_value: int, max_value: int, problem: str | None = None) -> Rule:
    """Require a number between `min_value` and `max_value`, inclusive."""
    message = problem or f"must be between {min_value} and {max_value}"
    return custom_rule(lambda number: number.between(min_value, max_value), message)


def positive(problem: str = "must be > 0") -> Rule:
    """Require a number greater than zero."""
    return custom_rule(lambda number: number > 0, problem)


def non_blank(problem: str = "must not be blank") -> Rule:
    """Require at least one non-whitespace character."""
    return custom_rule(has_content, problem)


def one_of(allowed: Sequence[str], problem: str | None = None) -> Rule:
    """Require an exact match with one of the `allowed` values."""
    return custom_rule(
        lambda text: text.isin(*allowed),
        problem or f"must be one of {', '.join(allowed)}",
    )


def matches(pattern: str, problem: str) -> Rule:
    """Require the entire string to match the regular expression."""
    return custom_rule(lambda text: full_match(text, pattern), problem)


def validate(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the converted values, plus `bad_field` and `problem` for each row's first validation failure.

    Valid rows have a null `problem`; invalid rows have null converted values.
    """
    values, failures = zip(*(field.evaluate() for field in fields))
    is_valid = F.col("_failure").isNull()
    return df.withColumn("_failure", F.coalesce(*failures)).select(
        *df.columns,
        *(
            F.when(is_valid, value).alias(field.into)
            for field, value in zip(fields, values)
            if field.into
        ),
        "_failure.bad_field",
        "_failure.problem",
    )


def passes_validation(fields: Sequence[Field]) -> Column:
    """Return a boolean column that is true for rows that pass every rule."""
    return F.coalesce(*(field.evaluate()[1] for field in fields)).isNull()


def all_failures(fields: Sequence[Field]) -> Column:
    """Return an array of the first failure per invalid field, for reports that list all errors in a row."""
    return F.array_compact(F.array(*(field.evaluate()[1] for field in fields)))
