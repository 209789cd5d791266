"""Validate prediction calls against the contract, which allows no extra fields.

Each call is validated within its own row, using array functions over at most ``MAX_BATCH_SIZE`` houses. Validation
needs no shuffle or state, so the same code works for batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmark.columns import CONTRACT_FIELDS, PRODUCTION_CLIENT
from hearthmark.contract import Contract, parse_house_struct, cast_contract_fields
from hearthmark.functions.documents import (
    json_value,
    may_be_printed_value,
    trim_json,
    with_json_fields,
)
from hearthmark.functions.sql import comma_join, let, text_array
from hearthmark.operators.skew import spread

BATCH_ROUTE = "/predict/batch"
MAX_BATCH_SIZE = 100

_CALL_COLUMNS = ("call_id", "service", "called_at", "client")
EFFECTIVE_REQUEST_ID = "coalesce(nullif(request_id, ''), string(call_id))"


def _error_struct(house_no: str, field: str, error_code: str) -> str:
    return f"named_struct('house_no', {house_no}, 'field', {field}, 'problem', {error_code})"


def _validated_house_struct(item_json: str, house_no: str, contract: Contract) -> str:
    """Return SQL for a struct of the parsed ``house`` and its ``problems``. Null input is reported as a type error."""

    def extract_field(field: str) -> str:
        # Parsed as strings, 5 and "5" are identical. That is intended for numbers, but categories must be JSON strings.
        if any(map(may_be_printed_value, contract.rules[field].allowed)):
            return json_value(
                f"variant_get(try_parse_json({item_json}), '$.{field}')", "string"
            )
        return f"texts.{field}"

    raw_fields = f"from_json({item_json}, '{comma_join(f'{field} STRING' for field in CONTRACT_FIELDS)}')"
    house = let(
        "texts",
        raw_fields,
        parse_house_struct({field: extract_field(field) for field in CONTRACT_FIELDS}),
    )
    field_error = _error_struct(
        house_no,
        "bad.field",
        "if(array_contains(sent.names, bad.field), bad.problem, 'missing')",
    )
    extra_key_error = _error_struct(house_no, "name", "'extra'")
    non_object_error = _error_struct(house_no, "'house'", "'type'")
    errors = f"""
        if(sent.names IS NULL, array({non_object_error}), concat(
            transform({contract.problems("sent.house")}, bad -> {field_error}),
            transform(array_except(sent.names, {text_array(CONTRACT_FIELDS)}), name -> {extra_key_error})))"""
    payload = f"struct({house} AS house, json_object_keys({item_json}) AS names)"
    return let("sent", payload, f"struct(sent.house AS house, {errors} AS problems)")


def _batch_items(document: str) -> str:
    """Return SQL for the ``houses`` items as JSON strings (null for non-objects), or null if it is not an array."""
    parsed_items = f"try_variant_get(try_parse_json({document}), '$.houses', 'ARRAY<STRUCT<any: INT>>')"
    raw_items = f"from_json({document}, 'houses ARRAY<STRING>').houses"
    return f"zip_with({parsed_items}, {raw_items}, (parsed, item) -> if(parsed IS NULL, NULL, item))"


def validate_calls(requests_df: DataFrame, contract: Contract) -> DataFrame:
    """Validate each call and add the ``client``, ``houses``, ``problems`` and ``valid`` columns."""
    is_batch = f"route = '{BATCH_ROUTE}'"
    parsed_df = (
        with_json_fields(spread(requests_df, "call_id"), "body", {})
        .selectExpr("*", f"if(is_object, {trim_json('body')}, NULL) AS document")
        .selectExpr(
            "*",
            f"if({is_batch}, {_batch_items('document')}, array_compact(array(document))) AS items",
        )
    )
    has_valid_size = f"array_size(items) BETWEEN 1 AND {MAX_BATCH_SIZE}"
    validated_df = parsed_df.selectExpr(
        *requests_df.columns,
        f"""CASE WHEN document IS NULL THEN array({_error_struct("0", "'body'", "'json'")})
                 WHEN NOT {is_batch} THEN array()
                 ELSE concat(
                     transform(array_except(json_object_keys(document), array('houses')),
                               name -> {_error_struct("0", "name", "'extra'")}),
                     if({has_valid_size}, array(), array({_error_struct("0", "'houses'", "'size'")}))) END AS of_call""",
        f"""transform(if({has_valid_size}, items, array()),
                      (item, place) -> {_validated_house_struct("item", "place + 1", contract)}) AS checked""",
    )
    # The generator blocks predicate pushdown, which would duplicate the validation expression in downstream filters.
    result_struct = "struct(checked.house AS houses, concat(of_call, flatten(checked.problems)) AS problems)"
    return validated_df.selectExpr(
        *requests_df.columns, f"inline(array({result_struct}))"
    ).selectExpr(
        "*",
        "array_size(problems) = 0 AS valid",
        f"coalesce(nullif(traffic_source, ''), '{PRODUCTION_CLIENT}') AS client",
    )


def explode_validation_errors(validated_df: DataFrame) -> DataFrame:
    """Return one row per error: (call_id, house_no, field, problem). Call-level errors have ``house_no`` 0."""
    return validated_df.selectExpr("call_id", "inline(problems)")


def accepted_houses(
    validated_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode valid calls into one typed row per house. Each house in a batch gets its own ID for tracing."""
    houses_df = validated_df.where("valid").selectExpr(
        "*", "posexplode(houses) AS (place, house)"
    )
    suffix = f"if(route = '{BATCH_ROUTE}', concat('-', place + 1), '')"
    id_exprs = (
        "place + 1 AS house_no",
        f"concat({EFFECTIVE_REQUEST_ID}, {suffix}) AS prediction_id",
    )
    return houses_df.selectExpr(
        *_CALL_COLUMNS, *id_exprs, *cast_contract_fields("house"), *passthrough_columns
    )
