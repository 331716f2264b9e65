"""Schema validation and type casting for JSON records.

Spark's own JSON reader ignores unknown fields and missing required ones, and silently nulls values such as
``12.0`` in an integer column. Here every field is read as a string and validated explicitly, and each error
is reported. The values of a valid record then need only a plain cast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, col, explode, from_json

from hoopstats.functions.sql import literal
from hoopstats.sources.feeds import Target
from hoopstats.sources.landings import quote_numbers

_NUMBER = r"r'^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z'"


def _fits_type_sql(expr: str, sql_type: str) -> str:
    """Build a SQL predicate checking that a non-null string is a valid ``sql_type``. The common format is tried first."""
    decimal_sql = f"try_cast({expr} AS decimal(38, 18))"
    return {
        "bigint": rf"""{expr} RLIKE r'^-?[0-9]{{1,18}}\z' OR CASE
            WHEN {expr} RLIKE r'^-?[0-9]+(\.0+)?\z' THEN try_cast(substring_index({expr}, '.', 1) AS bigint)
            WHEN {expr} RLIKE {_NUMBER} AND {expr} ILIKE '%e%' AND double({expr}) % 1 = 0 AND {decimal_sql} % 1 = 0
                THEN try_cast({decimal_sql} AS bigint) END IS NOT NULL""",
        "double": rf"""{expr} RLIKE r'^-?[0-9]{{1,18}}(?:\.[0-9]+)?\z'
            OR {expr} RLIKE {_NUMBER} AND abs(double({expr})) < double('inf')""",
        "date": rf"{expr} RLIKE r'^(?!0000)[0-9]{{4}}(-[0-9][0-9]){{2}}\z' AND try_cast({expr} AS date) IS NOT NULL",
        "boolean": f"{expr} IN ('true', 'false', '1', '0')",
    }[sql_type]


def _column_text(target: Target, sql_type: str, field_sql: str) -> str:
    return (
        f"substring_index({field_sql}, 'T', 1)"
        if target.date_has_time and sql_type == "date"
        else field_sql
    )


def _errors_sql(target: Target) -> str:
    """Build SQL that lists the validation errors in the ``fields`` map, in one pass regardless of table width."""
    types = target.table.types

    def format_field_list(columns: Iterable[str]) -> str:
        return ", ".join(
            literal(target.fields[name]) for name in columns if name in target.fields
        )

    type_checks = " ".join(
        f"WHEN field.key IN ({names}) THEN {_fits_type_sql(_column_text(target, sql_type, 'field.value'), sql_type)}"
        for sql_type in ("bigint", "double", "date", "boolean")
        if (
            names := format_field_list(
                name for name in types if types[name] == sql_type
            )
        )
    )
    required_fields = format_field_list(target.table.required)
    return f"""concat(
        transform(map_entries(fields), field -> CASE
            WHEN field.key NOT IN ({format_field_list(types)}) THEN 'unknown:' || field.key
            WHEN field.value IS NULL THEN IF(field.key IN ({required_fields}), 'missing:' || field.key, NULL)
            WHEN NOT CASE {type_checks} ELSE true END THEN 'bad:' || field.key END),
        transform(array_except(array({required_fields}), map_keys(fields)), name -> 'missing:' || name))"""


def checked(records_df: DataFrame, *targets: Target) -> DataFrame:
    """Parse the JSON in ``record`` once into a ``fields`` map, and add an array of validation ``errors``.

    Each record is validated against the target for its ``entity``. ``errors`` is sorted, and empty for a valid record.
    It has ``missing:FIELD`` for a required field that is absent or null, ``unknown:FIELD`` for an undeclared field, and
    ``bad:FIELD`` for a value that is invalid for its column type.
    """
    entity_cases = " ".join(
        f"WHEN {literal(target.entity)} THEN {_errors_sql(target)}"
        for target in targets
    )
    errors = (
        f"sort_array(array_distinct(array_compact(CASE entity {entity_cases} END)))"
    )
    # Exploding a one-element array is an optimizer barrier: filter pushdown cannot inline the expression at each use.
    fields = explode(array(from_json(quote_numbers("record"), "map<string, string>")))
    return records_df.withColumn("fields", fields).selectExpr(
        "*", f"explode(array({errors})) AS errors"
    )


def is_valid() -> Column:
    """Return a predicate matching :func:`checked` records with no validation errors."""
    return array_size("errors") == 0


def typed_columns(target: Target, fields_col: str = "fields") -> dict[str, str]:
    """Build a SQL cast for each mapped column from a valid record's strings in the map or struct ``fields_col``."""
    casts = {}
    for name, field in target.fields.items():
        sql_type = target.table.types[name]
        string_sql = _column_text(target, sql_type, f"{fields_col}['{field}']")
        # Cast integers via decimal, since they may be written as 12.0 or in scientific notation.
        value_sql = (
            f"CAST({string_sql} AS decimal(19))" if sql_type == "bigint" else string_sql
        )
        casts[name] = f"CAST({value_sql} AS {sql_type})"
    return casts


def conform(records_df: DataFrame, target: Target) -> DataFrame:
    """Return a target's valid records, replacing ``record`` with the table's typed columns."""
    valid_df = checked(
        records_df.filter(col("entity") == target.entity), target
    ).filter(is_valid())
    passthrough_cols = [
        name for name in records_df.columns if name not in ("record", *target.fields)
    ]
    return valid_df.selectExpr(
        *passthrough_cols,
        *(f"{expr} AS `{name}`" for name, expr in typed_columns(target).items()),
    )
