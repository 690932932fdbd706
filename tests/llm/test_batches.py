"""Tests for the memory a worker retains after processing its chunks."""

import subprocess
import sys
from pathlib import Path

WORKER_SCRIPT = """
import re
import numpy as np
import pyarrow as pa
from heartwood.llm.batches import chunks

def megabytes():
    with open("/proc/self/status") as status:
        return int(re.search(r"RssAnon:\\s+(\\d+)", status.read())[1]) // 1024

for chunk in chunks([pa.record_batch({"text": ["some words"]})]):
    before = megabytes()
    survivors = [np.ones(8000) for _ in range(3000)][99::100]
print(megabytes() - before)
"""


def test_worker_releases_memory_after_last_chunk():
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", WORKER_SCRIPT], cwd=Path(__file__).parents[2]
            )
        )
        < 30
    )
