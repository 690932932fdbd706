"""Parse and validate scoring requests, whose twelve string features may vary in case, whitespace and spelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from heartwood.functions.text import canonical_word, parse_number
from heartwood.operators.tables import require_columns, with_columns_no_pushdown
from heartwood.operators.validation import Rules, is_valid, quarantine
from heartwood.screening.columns import (
    CATEGORIES,
    HABITS,
    MARKERS,
    MEASUREMENTS,
    RAW_FEATURES,
)

REQUEST_ID = "request_id"
REQUEST_SCHEMA = "request_id bigint, clinic_id bigint, sent_at timestamp, " + ", ".join(
    f"{name} string" for name in RAW_FEATURES
)

# Accepted spellings for each canonical category value.
GENDER_SYNONYMS = {"Male": ("m", "male"), "Female": ("f", "female")}
LEVEL_SYNONYMS = {
    "Low": ("low",),
    "Medium": ("normal", "medium", "med"),
    "High": ("high",),
}
YES_NO_SYNONYMS = {"Yes": ("yes", "y", "true", "1"), "No": ("no", "n", "false", "0")}
SYNONYMS = {
    "gender": GENDER_SYNONYMS,
    **dict.fromkeys(MARKERS, LEVEL_SYNONYMS),
    **dict.fromkeys(HABITS, YES_NO_SYNONYMS),
}


def canonical_fields() -> dict[str, Column]:
    """Build expressions that parse each feature to a number or canonical category, or null if parsing fails."""
    fields = {name: col(name).cast("string") for name in RAW_FEATURES}
    return {
        name: (
            parse_number(field)
            if name in MEASUREMENTS
            else canonical_word(field, SYNONYMS[name])
        )
        for name, field in fields.items()
    }


class ParsedRequests:
    """Scoring requests parsed once, with the parsed columns in ``values`` and the validation rules in ``rules``."""

    def __init__(self, requests_df: DataFrame):
        require_columns(requests_df, [REQUEST_ID, *RAW_FEATURES], "The request table")
        self.rows = requests_df
        fields = canonical_fields()
        # Use two projections: the generated method for all twelve fields would be too large to JIT-compile.
        for names in (MEASUREMENTS, CATEGORIES):
            self.rows = with_columns_no_pushdown(
                self.rows, {f"canonical_{name}": fields[name] for name in names}
            )
        self.values = {name: col(f"canonical_{name}") for name in RAW_FEATURES}
        self.rules: Rules = {name: self._rule(name) for name in RAW_FEATURES}

    def _rule(self, name: str) -> Column:
        parse_error = "not_a_number" if name in MEASUREMENTS else "unknown_value"
        rule = when(isnull(name), "missing").when(
            isnull(self.values[name]), parse_error
        )
        return (
            rule.when(self.values[name] <= 0, "not_positive")
            if name == "height"
            else rule
        )

    def valid(self, *extra_cols: str) -> DataFrame:
        """Return the ID, ``extra_cols`` and canonical features of valid requests, without deduplicating."""
        features = [f"canonical_{name} AS {name}" for name in RAW_FEATURES]
        return self.rows.filter(is_valid(self.rules)).selectExpr(
            REQUEST_ID, *extra_cols, *features
        )

    def invalid(self, extra_rules: Rules | None = None) -> DataFrame:
        """Return deduplicated raw requests that violate ``rules`` or ``extra_rules``, with a ``faults`` column."""
        return quarantine(self.rows, self.rules, extra_rules).drop(
            *self.values.values()
        )
