"""Rule thresholds, verdict statuses and predicates shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Verdict statuses. Downstream systems depend on these exact values.
FRAUD = "FRAUD"
GENUINE = "GENUINE"
ERROR = "error"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the score and speed rules. A value equal to its threshold passes."""

    min_score: float = 200.0
    max_speed_kmh: float = 900.0


DEFAULT_THRESHOLDS = Thresholds()


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so that a rule with a missing operand does not trigger."""
    return coalesce(condition, lit(False))


def is_fraud() -> Column:
    """Return whether ``status`` is exactly ``FRAUD``."""
    return col("status") == FRAUD


def is_genuine() -> Column:
    """Return whether ``status`` is exactly ``GENUINE``."""
    return col("status") == GENUINE


def is_judged() -> Column:
    """Return whether ``status`` is exactly ``FRAUD`` or ``GENUINE``."""
    return col("status").isin(FRAUD, GENUINE)


def is_error() -> Column:
    """Return whether a verdict's ``status`` indicates that the message could not be screened."""
    return col("status") == ERROR


def total_amount(condition: Column | None = None) -> Column:
    """Return an aggregate that sums ``amount`` over the rows matching ``condition``, defaulting to 0."""
    amount = col("amount") if condition is None else when(condition, col("amount"))
    return coalesce(F.sum(amount), lit(0))


def all_not_null(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null, in a form that supports predicate pushdown."""
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition
