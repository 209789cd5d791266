"""The serving contract: required request fields and their validation rules."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthmark.columns import (
    CONTRACT_FIELDS,
    CONTRACT_NUMERIC,
    CONTRACT_TEXT,
    FEATURE_TYPES,
)
from hearthmark.functions.scalars import to_number
from hearthmark.functions.sql import comma_join, case_when, number, is_in, text

# The type of each contract field, as exposed to callers.
FIELD_KINDS = {
    field: {"int": "int", "double": "float", "string": "text"}[FEATURE_TYPES[field]]
    for field in CONTRACT_FIELDS
}


@dataclass(frozen=True)
class FieldRule:
    """A field's validation rule. Bounds are inclusive, None means unbounded, and text must be in ``allowed``."""

    kind: str
    min_value: float | None = None
    max_value: float | None = None
    allowed: tuple[str, ...] = ()

    def out_of_range(self, value: str) -> str:
        """Return a predicate that is true for out-of-range values and false for nulls."""
        out_of_bounds = (
            f"{value} < {number(self.min_value)} OR {value} > {number(self.max_value)}"
        )
        return f"coalesce({out_of_bounds}, false)"

    def number_problem(self, value: str) -> str:
        non_integer_clause = (
            f" OR {value} != rint({value})" if self.kind == "int" else ""
        )
        return case_when(
            {
                "type": f"{value} IS NULL{non_integer_clause}",
                "range": self.out_of_range(value),
            }
        )

    def text_problem(self, value: str) -> str:
        return f"if({is_in(value, self.allowed)}, NULL, 'choice')"


@dataclass(frozen=True)
class Contract:
    rules: Mapping[str, FieldRule]

    @classmethod
    def from_table(cls, field_rules: DataFrame) -> "Contract":
        """Build the contract from a table with one rule per field."""
        rules = {field: FieldRule(kind) for field, kind in FIELD_KINDS.items()}
        for row in field_rules.where(is_in("field", CONTRACT_FIELDS)).collect():
            allowed = tuple(entry for entry in row.allowed or () if entry is not None)
            rules[row.field] = FieldRule(
                row.kind, row.min_value, row.max_value, allowed
            )
        return cls(rules)

    def range_faults(self) -> dict[str, str]:
        """Map each numeric field to an out-of-range predicate on its typed column."""
        return {
            field: self.rules[field].out_of_range(field) for field in CONTRACT_NUMERIC
        }

    def problems(self, house: str) -> str:
        """Build an array of (field, problem) violations for a :func:`parse_house_struct` struct; empty if valid."""
        checks = {
            **{
                field: self.rules[field].number_problem(f"{house}.{field}")
                for field in CONTRACT_NUMERIC
            },
            **{
                field: self.rules[field].text_problem(f"{house}.{field}")
                for field in CONTRACT_TEXT
            },
        }
        check_results = comma_join(
            f"struct({text(field)} AS field, {check} AS problem)"
            for field, check in checks.items()
        )
        return f"filter(array({check_results}), finding -> finding.problem IS NOT NULL)"


def parse_house_struct(raw_fields: Mapping[str, str]) -> str:
    """Parse raw contract fields into a struct. Numbers are doubles so that non-integer values remain detectable."""
    numeric_exprs = {field: to_number(raw_fields[field]) for field in CONTRACT_NUMERIC}
    return f"struct({comma_join(f'{numeric_exprs.get(field, raw_fields[field])} AS {field}' for field in CONTRACT_FIELDS)})"


def cast_contract_fields(house: str) -> list[str]:
    """Return expressions that cast the fields of a validated house struct to the training table's types."""
    return [
        f"try_cast({house}.{field} AS {FEATURE_TYPES[field]}) AS {field}"
        for field in CONTRACT_FIELDS
    ]
