"""The test tables: TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)
