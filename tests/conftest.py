import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from heartwood.operators import encoding, joins, ordered
from heartwood.plans.training import train_and_evaluate
from heartwood.session import build_session
from tests.awkward import generate_edge_case_tables, write_input_folder


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, which don't benefit from large memory pages.
        "spark.buffer.pageSize": "1m",
    }
    session = build_session(spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _input_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _input_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _input_folder("sf0.01")


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small tables exercise the code paths for very large ones."""
    monkeypatch.setattr(ordered, "ROWS_PER_FENCE", 2)
    monkeypatch.setattr(ordered, "MIN_FENCES", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_SHARE", 10)
    monkeypatch.setattr(encoding, "INLINE_VALUES", 4)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tiny_dir) -> str:
    return write_input_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), tiny_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir) -> str:
    """Create an input directory in which every table except ``saved_trees`` is empty."""
    tables = {
        name: rows if name == "saved_trees" else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_input_folder(tmp_path_factory.mktemp("empty"), tables, tiny_dir)


@pytest.fixture(scope="session")
def trained(spark, small_dir, tmp_path_factory) -> SimpleNamespace:
    """Run full training once on the small dataset and return its ``folder``, ``model_dir`` and ``outcomes``."""
    output_dir = tmp_path_factory.mktemp("training")
    outcomes = train_and_evaluate(spark, small_dir, str(output_dir))
    return SimpleNamespace(
        folder=output_dir, model_dir=str(output_dir / "model"), outcomes=outcomes
    )
