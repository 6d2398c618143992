"""Tests that concatenating Spark's Arrow batches during scoring does not affect predictions."""

import numpy as np
import pytest

from tests.support import SMALL_ENSEMBLES, make_low_cardinality_dataset
from tillcast.models.boosting import fit_boosted_trees
from tillcast.models.layout import COMPACT_INPUTS_COLUMN
from tillcast.models.training import BOOSTED
from tillcast.models.trees import SCORED_BATCHES

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def batch_rows(spark):
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 7)
    yield 7
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def test_concatenated_batches_keep_predictions_aligned_with_rows(spark, batch_rows):
    data = make_low_cardinality_dataset(spark)
    model = fit_boosted_trees(data, SMALL_ENSEMBLES.estimator(BOOSTED), 1)
    scored_pdf = data.layout.compact(model.transform(data.train.coalesce(1))).toPandas()
    bin_indices = model.cells.places(np.vstack(scored_pdf[COMPACT_INPUTS_COLUMN]))
    assert len(scored_pdf) == data.train_rows > 2 * batch_rows * SCORED_BATCHES
    assert list(scored_pdf.prediction) == list(
        sum(tree.predict(bin_indices, model.cells, model.depth) for tree in model.trees)
    )
    assert model.transform(data.train.where("qty < 0")).collect() == []
