"""Codegen size tests. The JVM won't JIT-compile methods over 8,000 bytes, which makes table scans many times slower."""

import re

from heartwood.models import forest
from heartwood.models.binned_forest import grow_forest
from heartwood.plans.training import TrainingConfig, fit_patient_model
from heartwood.screening.columns import CATEGORIES, LABEL, MEASUREMENTS, ROW_ID
from heartwood.storage import write_table


def test_training_input_codegen_stays_below_jit_limit(
    spark, monkeypatch, capsys, tmp_path
):
    captured_dfs = []
    monkeypatch.setattr(forest, "SPARK_ML_ROWS", 0)
    monkeypatch.setattr(
        forest,
        "grow_forest",
        lambda df, *args: captured_dfs.append(df) or grow_forest(df, *args),
    )
    # Synthetic patient data.
    patients_df = spark.range(200).selectExpr(
        f"id AS {ROW_ID}",
        f"id % 2 AS {LABEL}",
        *(f"50D + id AS {name}" for name in MEASUREMENTS),
        *(f"string(id % 3) AS {name}" for name in CATEGORIES),
    )
    fit_patient_model(
        write_table(patients_df, str(tmp_path)), TrainingConfig(trees=2, depth=1)
    )
    assert len(captured_dfs[0].collect()) == 160
    captured_dfs[0].explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
