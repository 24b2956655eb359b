"""Sample data fixtures for the text operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings

# Disable timing checks: Spark runs on the same machine, so example timings are unreliable.
settings.register_profile(
    "beside-spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def sample_documents(sample: str) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
