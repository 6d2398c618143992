"""Tests for the scheduling of concurrent model fits."""

import time
from functools import partial

from tests.support import make_low_cardinality_dataset
from tillcast.models import training
from tillcast.models.training import BOOSTED, FOREST, LINEAR


def test_boosting_starts_after_other_fits_complete(spark, monkeypatch):
    completed, names = [], [LINEAR, BOOSTED, FOREST]

    def fit(name):
        completed_at_start = set(completed)
        time.sleep(0.3)
        completed.append(name)
        return completed_at_start

    monkeypatch.setattr(
        training,
        "planned_fits",
        lambda *_: {name: partial(fit, name) for name in names},
    )
    completed_before = training.train_models(
        make_low_cardinality_dataset(spark), None, names
    )
    assert list(completed_before) == names and completed_before[BOOSTED] == {
        LINEAR,
        FOREST,
    }
