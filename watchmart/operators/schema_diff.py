"""Column-level schema comparison and validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType

OK = "ok"
MISSING = "missing"
EXTRA = "extra"
MISTYPED = "mistyped"


class SchemaMismatchError(ValueError):
    """Raised when schema validation fails. `verdicts` maps each mismatched column to its status."""

    def __init__(self, statuses: Mapping[str, str]) -> None:
        self.verdicts = {
            name: status for name, status in statuses.items() if status != OK
        }
        super().__init__(
            "; ".join(
                f"column {name} is {status}" for name, status in self.verdicts.items()
            )
        )


def compare_schemas(expected: StructType, actual: StructType) -> dict[str, str]:
    """Return the status of every column in either schema, ignoring column order, case and nullability."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    statuses = {}
    for field in expected:
        dtype = actual_types.pop(field.name.lower(), None)
        statuses[field.name] = (
            MISSING
            if dtype is None
            else OK if dtype == field.dataType.simpleString() else MISTYPED
        )
    return statuses | {
        field.name: EXTRA for field in actual if field.name.lower() in actual_types
    }


def require_schema(expected: StructType, actual: StructType) -> None:
    """Raise `SchemaMismatchError` unless the two schemas have the same columns with the same types."""
    statuses = compare_schemas(expected, actual)
    if set(statuses.values()) != {OK}:
        raise SchemaMismatchError(statuses)
