"""Parse JSON against a schema, rejecting invalid syntax but tolerating type mismatches in individual fields.

`from_json` does neither. It ignores trailing content after the first value, coerces any value to a string field,
and drops a whole array if one element has the wrong shape. This module parses the text once into a variant, prunes
it to the declared fields, and keeps each leaf only if it has the declared JSON type.

The text is always parsed as the first element of an array ending in a sentinel, so trailing content either makes
the array malformed or shifts the sentinel. The sentinel is random, so the input cannot spoof it.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from deedwatch.functions.text import ISO_DATE_TIME

_END_SENTINEL = f"end_{uuid4().hex}"

# SQL templates that cast the variant `{leaf}` to each declared type. Integers over 64 bits are parsed as decimals.
_READERS = {
    StringType(): """if(
        schema_of_variant({leaf}) IN ('STRING', 'BIGINT') OR schema_of_variant({leaf}) RLIKE '^DECIMAL.(19|[23].),0',
        try_cast({leaf} AS string), NULL)""",
    LongType(): "if(schema_of_variant({leaf}) = 'BIGINT', try_cast({leaf} AS bigint), NULL)",
    BooleanType(): "if(schema_of_variant({leaf}) = 'BOOLEAN', try_cast({leaf} AS boolean), NULL)",
    TimestampNTZType(): (
        rf"try_cast(regexp_substr(try_cast({{leaf}} AS string), r'\A{ISO_DATE_TIME}\z') AS timestamp_ntz)"
    ),
}


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(value))


def is_json_object(text: Column) -> Column:
    """Return whether `text` is a well-formed JSON object; never null. Fields are validated but not deserialized."""
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    items = F.from_json(
        wrapped_json, f"array<struct<{_END_SENTINEL} boolean>>", strict_options
    )
    return items.eqNullSafe(
        F.expr(
            f"array(struct(NULL AS {_END_SENTINEL}), struct(true AS {_END_SENTINEL}))"
        )
    )


def with_json_value(
    df: DataFrame, col_name: str, text: Column, data_type: str
) -> DataFrame:
    """Parse the JSON in `text` into `col_name` as `data_type`; null if it is malformed or has a different shape."""
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))
    value = F.when(
        F.try_variant_get(col_name, "$[1]", "string") == _END_SENTINEL,
        F.try_variant_get(col_name, "$[0]", data_type),
    )
    return df.withColumn(col_name, evaluate_once(items)).withColumn(
        col_name, evaluate_once(value)
    )


def with_json_fields(
    df: DataFrame, col_name: str, text: Column, schema: str
) -> DataFrame:
    """Extract the fields in the DDL `schema` into `col_name`; null unless `text` is a well-formed JSON object.

    The leaves remain variants. To flatten an array, explode it first and apply `cast_fields` to the elements,
    which keeps the whole computation in codegen.
    """
    return with_json_value(
        df, col_name, text, _with_variant_leaves(DataType.fromDDL(schema))
    )


def cast_fields(
    struct_col: str, schema: str, readers: Mapping[str, str] | None = None
) -> Column:
    """Cast the leaves of `struct_col`, a struct from `with_json_fields`, to the types declared in `schema`.

    A missing, null or mistyped field becomes null without affecting the others. String fields also accept
    integers, converted to strings. `readers` maps field names to custom SQL templates over `{leaf}`.
    """
    return F.expr(_build_cast_expr(struct_col, DataType.fromDDL(schema), readers or {}))


def with_json_object(
    df: DataFrame,
    col_name: str,
    text: Column,
    schema: str,
    readers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse `text` into `col_name` as a struct typed by `cast_fields`; null unless it is a well-formed JSON object."""
    return with_json_fields(df, col_name, text, schema).withColumn(
        col_name, cast_fields(col_name, schema, readers)
    )


def _with_variant_leaves(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_ddls = (
            f"`{field.name}`: {_with_variant_leaves(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(field_ddls)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_with_variant_leaves(data_type.elementType)}>"
    return "variant"


def _build_cast_expr(
    expr: str, data_type: DataType, readers: Mapping[str, str], field_name: str = ""
) -> str:
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, element -> {_build_cast_expr('element', data_type.elementType, readers)})"
    if isinstance(data_type, StructType):
        field_exprs = (
            f"{_build_cast_expr(f'{expr}.`{field.name}`', field.dataType, readers, field.name)} AS `{field.name}`"
            for field in data_type
        )
        return f"if({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"
    return readers.get(field_name, _READERS[data_type]).replace("{leaf}", expr)
