"""Strict parsing of JSON objects.

Spark's JSON functions are permissive in two ways that would corrupt counts: they ignore trailing content after the
first value, so two concatenated lines parse as one, and they coerce any value to a string when the schema asks
for one. These helpers require exactly one object and return null for values of the wrong type.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from hearthmark.functions.scalars import trim_whitespace
from hearthmark.functions.sql import comma_join, let, text
from hearthmark.session import configure

# Matches text that could be a serialized non-string JSON value.
_SERIALIZED_VALUE_PATTERN = (
    r"(?m)^(?:[\[{]|(?:true|false|-?[0-9][0-9.eE+-]*+|\"-?Infinity\")$)"
)
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_bad')"


def may_be_printed_value(value: str) -> bool:
    """Return whether a parsed string could have been coerced from a JSON number, boolean, array or object."""
    return re.search(_SERIALIZED_VALUE_PATTERN, value) is not None


def trim_json(source: str) -> str:
    """Trim whitespace around a JSON object, skipping the trim in the common case where there is none."""
    return f"if(startswith({source}, '{{') AND endswith({source}, '}}'), {source}, {trim_whitespace(source)})"


def _fenced(source: str) -> str:
    """Wrap the JSON in an array with a trailing sentinel that is reached only if the input is one complete value."""
    is_object = (
        f"startswith({source}, '{{') OR startswith({trim_whitespace(source)}, '{{')"
    )
    return f"""if({is_object}, concat('[', {trim_json(source)}, ',{{"_end":true}}]'), NULL)"""


def json_object(source: str) -> str:
    """Parse a string as a variant, returning null unless it is exactly one complete JSON object."""
    is_complete = "try_variant_get(fenced, '$[1]._end', 'boolean')"
    return let(
        "fenced",
        f"try_parse_json({_fenced(source)})",
        f"if({is_complete}, variant_get(fenced, '$[0]'), NULL)",
    )


def json_members(source: str) -> str:
    """Parse a JSON object into a map of its top-level keys to variant values."""
    return f"try_cast({json_object(source)} AS MAP<STRING, VARIANT>)"


def json_value(variant: str, data_type: str) -> str:
    """A variant as 'string', 'double', 'int', 'boolean' or 'array<string>', and null if it is something else."""
    if data_type == "array<string>":
        return f"transform(try_cast({variant} AS ARRAY<VARIANT>), entry -> {json_value('entry', 'string')})"
    type_check = {
        "string": "= 'STRING'",
        "double": "NOT IN ('STRING', 'BOOLEAN')",
        "int": "= 'BIGINT'",
        "boolean": "= 'BOOLEAN'",
    }[data_type]
    return f"if(schema_of_variant({variant}) {type_check}, try_cast({variant} AS {data_type}), NULL)"


def with_json_fields(
    df: DataFrame, source: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse the JSON in ``source``, adding ``is_object`` and a typed column for each key in ``fields``.

    Typed ``from_json`` is several times faster than variant parsing, so it runs on every row first. Only rows
    flagged as corrupt, or whose strings may have been coerced from other types, fall back to variant parsing.
    """
    configure(df.sparkSession)
    fields_ddl = comma_join(
        f"{name}: {data_type}"
        for name, data_type in {**fields, "_end": "boolean"}.items()
    )
    schema = f"_fenced ARRAY<STRUCT<{fields_ddl}>>, _bad STRING"
    fast_parse = f"""from_json(concat('{{"_fenced":', {_fenced(source)}, '}}'), '{schema}', {_STRICT_JSON_OPTIONS})"""

    fast_record = "get(_quick._fenced, 0)"
    string_fields = comma_join(
        [
            "''",
            *(
                f"{fast_record}.{name}"
                for name, data_type in fields.items()
                if "string" in data_type
            ),
        ]
    )
    is_fast_parse_valid = (
        "_quick._bad IS NULL AND get(_quick._fenced, 1)._end "
        f"AND NOT concat_ws('\\n', {string_fields}) RLIKE {text(_SERIALIZED_VALUE_PATTERN)}"
    )
    typed_fields = [
        json_value(f"variant_get(document, '$.{name}')", data_type) + f" AS {name}"
        for name, data_type in fields.items()
    ]
    fallback_record = f"struct({comma_join([*typed_fields, 'true AS _end'])})"
    fallback_parse = let(
        "document",
        json_object(source),
        f"if(document IS NULL, NULL, {fallback_record})",
    )
    # Emit the record from a generator so it is computed once; predicate pushdown cannot inline the parse into a filter.
    return (
        df.selectExpr("*", f"{fast_parse} AS _quick")
        .selectExpr(
            *df.columns,
            f"if({is_fast_parse_valid}, {fast_record}, {fallback_parse}) AS _found",
        )
        .selectExpr(*df.columns, "explode(array(_found)) AS _record")
        .selectExpr(
            *df.columns,
            "_record IS NOT NULL AS is_object",
            *(f"_record.{name}" for name in fields),
        )
    )
