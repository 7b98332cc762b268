"""Small document tables with odd rows. All texts in these tests are made up."""

from __future__ import annotations

import os
import sys

import pytest

HOME = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, HOME)
# Set before the session starts, so that its Python workers find the package.
os.environ["PYTHONPATH"] = os.pathsep.join([HOME, os.environ.get("PYTHONPATH", "")])


@pytest.fixture()
def documents(spark):
    """Make a table of documents from texts, with ids from 0 and a column whose name operators use inside."""

    def make(texts):
        rows = [(k, text, "kept", k % 3) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string, component long")

    return make
