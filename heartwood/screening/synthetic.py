"""Generate a synthetic patient table of any size without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heartwood.functions.draws import KeyedRandom
from heartwood.functions.formula import illness_probability, linear_score
from heartwood.screening.columns import LABEL, RAW_FEATURES, ROW_ID

# Feature distributions of the synthetic population.
AGE_DISTRIBUTION = {"lowest": 25, "highest": 80}
HEIGHT_DISTRIBUTION = {
    "mean": 168.0,
    "deviation": 10.0,
    "lowest": 145.0,
    "highest": 200.0,
}
WEIGHT_DISTRIBUTION = {
    "mean": 72.0,
    "deviation": 14.0,
    "lowest": 40.0,
    "highest": 140.0,
}
CATEGORY_PROBABILITIES = {
    "gender": {"Male": 0.52, "Female": 0.48},
    "cholesterol": {"Low": 0.30, "Medium": 0.45, "High": 0.25},
    "glucose": {"Low": 0.35, "Medium": 0.45, "High": 0.20},
    "blood_sugar": {"Low": 0.40, "Medium": 0.40, "High": 0.20},
    "smoking": {"Yes": 0.30, "No": 0.70},
    "drinking": {"Yes": 0.35, "No": 0.65},
    "yoga": {"Yes": 0.35, "No": 0.65},
    "exercise": {"Yes": 0.45, "No": 0.55},
    "gym": {"Yes": 0.30, "No": 0.70},
}
SCORE_NOISE = 0.6


def generate_synthetic_patients(
    keys_df: DataFrame, key: str, seed: int = 42
) -> DataFrame:
    """Generate one patient per row of ``keys_df`` (e.g. ``spark.range(n)``), sampling labels from the risk formula."""
    rng = KeyedRandom(col(ROW_ID), seed)
    features = {
        "age": rng.integer("age", **AGE_DISTRIBUTION),
        "height": rng.clipped_normal("height", **HEIGHT_DISTRIBUTION),
        "weight": rng.clipped_normal("weight", **WEIGHT_DISTRIBUTION),
        **{
            name: rng.choice(name, probabilities)
            for name, probabilities in CATEGORY_PROBABILITIES.items()
        },
    }
    label_probability = illness_probability(
        linear_score() + rng.normal("noise", 0.0, SCORE_NOISE)
    )
    return (
        keys_df.select(col(key).cast("bigint").alias(ROW_ID))
        .withColumns({name: features[name] for name in RAW_FEATURES})
        .withColumn(LABEL, rng.bernoulli(LABEL, label_probability))
    )
