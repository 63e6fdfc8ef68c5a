"""Validation rules for each event type."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.functions.masking import is_masked
from cellmeter.functions.measures import is_type
from cellmeter.schemas import (
    ACTIVATION,
    CALL,
    DATA_SESSION,
    EVENT_TYPES,
    INCOMING,
    OUTGOING,
    RECHARGE,
    SMS,
)


@dataclass(frozen=True)
class ValidationRule:
    """A column constraint with a description and a predicate. A null predicate result counts as a failure."""

    demand: str
    test: Callable[[Column], Column]

    def complaint(self, column: str) -> Column:
        """Return an error message where the column violates the rule, otherwise null."""
        is_invalid = ~self.test(F.col(column)).eqNullSafe(True)
        return F.when(is_invalid, f"{column} must be {self.demand}")


def between(low: int, high: int) -> ValidationRule:
    """Build a rule requiring a value within an inclusive range."""
    return ValidationRule(
        f"between {low} and {high}", lambda value: value.between(low, high)
    )


def one_of(*allowed: object) -> ValidationRule:
    """Build a rule requiring one of the allowed values."""
    return ValidationRule(
        "one of " + ", ".join(map(str, allowed)), lambda value: value.isin(*allowed)
    )


PRESENT = ValidationRule("present", F.isnotnull)
ABSENT = ValidationRule("absent for this event type", F.isnull)

# Values expected from the network. Any TYPE_SPECIFIC_COLUMNS not listed for an event type must be null.
VALID_DIRECTION = one_of(INCOMING, OUTGOING)
VALID_TOWER_ID = between(1000, 9999)
RULES_BY_TYPE = {
    CALL: {
        "event_subtype": VALID_DIRECTION,
        "duration_seconds": between(10, 600),
        "cell_tower_id": VALID_TOWER_ID,
    },
    SMS: {"event_subtype": VALID_DIRECTION, "cell_tower_id": VALID_TOWER_ID},
    DATA_SESSION: {
        "duration_seconds": between(60, 7200),
        "data_mb": between(1, 500),
        "cell_tower_id": VALID_TOWER_ID,
    },
    RECHARGE: {"amount": one_of(500, 1000, 2000, 3000, 5000, 10000)},
    ACTIVATION: {},
}
TYPE_SPECIFIC_COLUMNS = (
    "event_subtype",
    "duration_seconds",
    "data_mb",
    "amount",
    "cell_tower_id",
)


def validation_errors(region_is_known: Column) -> dict[str, Column]:
    """Map each validated column to an expression that yields its error message, or null if it is valid."""
    common_rules = {
        "msisdn": ValidationRule("seven digits and a mask", is_masked),
        "event_type": one_of(*EVENT_TYPES),
        "region": ValidationRule("a known region", lambda _: region_is_known),
        "timestamp": PRESENT,
    }
    errors = {column: rule.complaint(column) for column, rule in common_rules.items()}
    for column in TYPE_SPECIFIC_COLUMNS:
        type_specific_errors = [
            F.when(is_type(event_type), rules.get(column, ABSENT).complaint(column))
            for event_type, rules in RULES_BY_TYPE.items()
        ]
        errors[column] = F.coalesce(*type_specific_errors)
    return errors
