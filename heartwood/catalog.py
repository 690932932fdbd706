"""Registry of all jobs, grouped by area and indexed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from heartwood.plans import (
    cohort,
    cross_validation,
    exploration,
    export,
    feature_rows,
    files,
    forms,
    ingestion,
    preparation,
    requests,
    risk,
    runs,
    saved_forest,
    scoring,
    study,
    training,
    upload_models,
    uploads,
)
from heartwood.streaming import jobs as streams

AREAS = (
    cohort,
    ingestion,
    preparation,
    export,
    exploration,
    training,
    cross_validation,
    requests,
    forms,
    scoring,
    risk,
    feature_rows,
    saved_forest,
    runs,
    study,
    uploads,
    upload_models,
    streams,
    files,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for area in AREAS for job in area.JOBS
}
