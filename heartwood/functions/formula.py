"""The additive risk formula: log-odds of illness as a weighted sum of a person's raw features."""

from pyspark.sql import Column
from pyspark.sql.functions import col, exp

from heartwood.functions.numeric import finite

# Formula coefficients. A numeric term is the value minus its centre; an indicator is 1 where the column exactly
# matches the category.
INTERCEPT = -1.2
NUMERIC_TERMS = {
    "age": {"centre": 45, "weight": 0.04},
    "weight": {"centre": 75, "weight": 0.015},
}
INDICATOR_WEIGHTS = {
    ("cholesterol", "High"): 0.70,
    ("cholesterol", "Medium"): 0.35,
    ("glucose", "High"): 0.55,
    ("glucose", "Medium"): 0.25,
    ("blood_sugar", "High"): 0.65,
    ("blood_sugar", "Medium"): 0.30,
    ("smoking", "Yes"): 0.45,
    ("drinking", "Yes"): 0.25,
    ("yoga", "Yes"): -0.22,
    ("exercise", "Yes"): -0.30,
    ("gym", "Yes"): -0.20,
}


def formula_terms() -> dict[str, Column]:
    """Return each term's expression by name. Numeric terms are null for missing values; indicators are never null."""
    terms = {
        name: finite(col(name)) - term["centre"] for name, term in NUMERIC_TERMS.items()
    }
    for name, category in INDICATOR_WEIGHTS:
        terms[f"{name}_{category}"] = col(name).eqNullSafe(category).cast("double")
    return terms


def linear_score() -> Column:
    """Compute the weighted sum of the terms, excluding the intercept."""
    weights = [
        *(term["weight"] for term in NUMERIC_TERMS.values()),
        *INDICATOR_WEIGHTS.values(),
    ]
    return sum(term * weight for term, weight in zip(formula_terms().values(), weights))


def illness_probability(score: Column) -> Column:
    """Convert a score to a probability of illness by adding the intercept and applying the sigmoid."""
    return 1.0 / (1.0 + exp(-INTERCEPT - score))
