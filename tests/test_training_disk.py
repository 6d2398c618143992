"""Tests for disk usage when training all four models."""

from unittest.mock import Mock

from tests.support import SMALL_ENSEMBLES, make_low_cardinality_dataset
from tillcast.models import trees
from tillcast.models.store import ModelStore
from tillcast.models.training import train_models


def test_ensembles_share_one_shuffle_and_training_does_not_checkpoint(
    spark, tmp_path, monkeypatch
):
    dataset = make_low_cardinality_dataset(spark)
    shuffle_spy = Mock(wraps=trees._deal_rows)
    monkeypatch.setattr(
        type(dataset.rows),
        "checkpoint",
        Mock(side_effect=AssertionError("the rows were copied")),
    )
    monkeypatch.setattr(trees, "_deal_rows", shuffle_spy)
    train_models(dataset, ModelStore(spark, str(tmp_path)), settings=SMALL_ENSEMBLES)
    assert shuffle_spy.call_count == 1
