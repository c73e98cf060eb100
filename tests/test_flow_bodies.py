"""Posted bodies and live CSV lines are handled in bounded pieces."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from netvigil.operators import features as fx


@pytest.fixture
def posts(spark):
    """Made-up posts: one flow, one too large for single precision, and a body that is no flow."""
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    bodies = ['{"Flow Duration": 5}', '[{"Flow Duration": 1e300}, {"Flow Duration": "7"}]', "7", "{bad"]
    return spark.createDataFrame([(i, at, "host", b) for i, b in enumerate(bodies)], "post_id long, received_at timestamp, sensor_host string, body string")


def python_steps(rows) -> int:
    return rows._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")


def test_rejected_bodies_have_their_reason(posts):
    assert {(r.post_id, r.reason) for r in fx.rejected_posts(posts).collect()} == {(2, "not_object_or_array"), (3, "invalid_json")}


class State:
    """Stands in for the state of one file's lines."""

    exists, kept = False, None

    @property
    def get(self):
        return self.kept

    def update(self, value):
        self.exists, self.kept = True, value
