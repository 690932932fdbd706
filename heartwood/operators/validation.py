"""Field-level validation that quarantines invalid records instead of failing the batch.

A rule is a column expression that evaluates to a violation code for one field, or null if the field is valid.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, isnan, isnull, lit, struct, when

from heartwood.errors import InvalidRecordsError
from heartwood.functions.columns import all_of

Rules = Mapping[str, Column]


def range_rule(value: Column, min_value: float, max_value: float) -> Column:
    """Build an inclusive range rule that reports ``missing`` (null or NaN), ``too_low`` or ``too_high``."""
    is_missing = value.isNull() | isnan(value)
    return (
        when(is_missing, "missing")
        .when(value < min_value, "too_low")
        .when(value > max_value, "too_high")
    )


def allowed_values_rule(value: Column, allowed_values: Sequence[str]) -> Column:
    """Build a rule that requires an exact match with an allowed value and reports ``missing`` or ``not_an_option``."""
    return when(value.isNull(), "missing").when(
        ~value.isin(*allowed_values), "not_an_option"
    )


def is_valid(rules: Rules) -> Column:
    """Return whether a record passes all rules."""
    return all_of(isnull(rule) for rule in rules.values())


def violation_count(rules: Rules) -> Column:
    """Count the rules that a record violates."""
    return sum(rule.isNotNull().cast("int") for rule in rules.values())


def violation_list(rules: Rules) -> Column:
    """Return a record's violations as an array of ``(field_name, fault)``, in rule order."""
    results = [
        struct(lit(name).alias("field_name"), rule.alias("fault"))
        for name, rule in rules.items()
    ]
    return F.filter(array(*results), lambda result: result["fault"].isNotNull())


def quarantine(
    df: DataFrame, rules: Rules, extra_rules: Rules | None = None
) -> DataFrame:
    """Return the deduplicated invalid records with their original values and a ``faults`` column of violations.

    ``extra_rules`` apply only to records that pass ``rules``. Deduplication runs after the filter, so only invalid
    records are shuffled.
    """
    passes = is_valid(rules)
    errors = violation_list(rules)
    if extra_rules:
        passes, errors = passes & is_valid(extra_rules), when(
            passes, violation_list(extra_rules)
        ).otherwise(errors)
    return df.filter(~passes).distinct().withColumn("faults", errors)


def require_valid_rows(df: DataFrame, key: str, rules: Rules) -> None:
    """Raise ``InvalidRecordsError`` if any record violates a rule, identifying one such record."""
    invalid_row = (
        df.filter(~is_valid(rules))
        .select(key, violation_list(rules).alias("faults"))
        .first()
    )
    if invalid_row is not None:
        details = ", ".join(
            f"{violation.field_name} is {violation.fault}"
            for violation in invalid_row.faults
        )
        raise InvalidRecordsError(
            f"The record with {key} {invalid_row[key]} is invalid: {details}."
        )
