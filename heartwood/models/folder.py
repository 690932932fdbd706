"""The artifact layout of a saved model directory, and its completion marker.

Artifacts are not overwritten atomically. Without the marker, new encodings could be loaded with a stale forest and
silently produce wrong scores.
"""

from pyspark.sql import SparkSession

from heartwood.errors import MissingArtifactError
from heartwood.storage import join_path, read_json, write_json

# Model subdirectory within a training job's output directory.
MODEL = "model"
# Subdirectory for a fallback model that a consuming job had to train itself, so it never overwrites ``MODEL``.
OWN_MODEL = "own_model"

STATUS = "status.json"
FOREST = "forest"
ENCODINGS = "encodings"

# Artifacts of the heart-risk model.
FILLS = "fills.json"
SCALER = "scaler.json"
FEATURE_ORDER = "feature_order.json"

# Artifact of a model trained on any other table.
LAYOUT = "layout.json"

# A forest without a depth limit has its own directory, in which a node table replaces ``FOREST``.
DEEP_MODEL = "deep_model"
NODES = "nodes"


def write_model_status(spark: SparkSession, model_dir: str, complete: bool) -> None:
    """Write the completion marker. Set it to False before writing any artifact, and to True after the last."""
    write_json(spark, join_path(model_dir, STATUS), {"complete": complete})


def require_complete_model(spark: SparkSession, model_dir: str) -> None:
    """Raise ``MissingArtifactError`` unless the directory contains a model marked as complete."""
    if not read_json(spark, join_path(model_dir, STATUS), "the saved model")[
        "complete"
    ]:
        raise MissingArtifactError(
            f"The saved model at {model_dir} is incomplete: its training hasn't finished."
        )


def get_complete_model_dir(spark: SparkSession, model_dir: str) -> str | None:
    """Return ``model_dir`` if it contains a model marked as complete, otherwise None."""
    try:
        require_complete_model(spark, model_dir)
    except MissingArtifactError:
        return None
    return model_dir
