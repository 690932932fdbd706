"""Configurable settings for training on a user-supplied table."""

from dataclasses import dataclass

from heartwood.errors import UntrainableError
from heartwood.models.forest import DEFAULT_DEPTH, ForestLearner

# Inclusive (min, max) bounds for each setting.
SETTING_LIMITS = {
    "test_size": (0.1, 0.4),
    "trees": (50, 500),
    "random_state": (0, 9999),
}


@dataclass(frozen=True)
class TrainingSettings:
    """The holdout fraction, number of trees, seed for both the train/test split and the forest, and tree parameters."""

    test_size: float = 0.2
    trees: int = 200
    random_state: int = 42
    depth: int = DEFAULT_DEPTH
    leaf_rows: int = 1

    def __post_init__(self) -> None:
        for name, (lower, upper) in SETTING_LIMITS.items():
            if not lower <= getattr(self, name) <= upper:
                raise UntrainableError(
                    f"{name} must lie within {lower}..{upper}, not at {getattr(self, name)}."
                )

    def learner(self) -> ForestLearner:
        """Create a ``ForestLearner`` from these settings."""
        return ForestLearner(self.trees, self.random_state, self.depth, self.leaf_rows)
