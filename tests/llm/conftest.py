"""Helpers for the tests of the training-data operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def small(spark):
    """Reads a table of the smallest data set."""
    def read(name):
        return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))
    return read
