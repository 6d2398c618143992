"""Tests that in-task feature encoding matches MLlib's indexer and row-by-row scoring."""

import numpy as np

from tests.support import make_df, history
from tillcast.forecasting.lines import recursive_forecast
from tillcast.models.layout import COMPACT_INPUTS_COLUMN, FeatureLayout
from tillcast.models.splits import FeatureBins, Tree
from tillcast.models.training import train_models
from tillcast.models.trees import TreeEnsemble

LAYOUT = FeatureLayout(
    ["qty", "lag_1"],
    {
        "category": ["category_", "category_Décor", "category_Socks"],
        "ship_state": [],
        "segment": ["segment_B2C"],
    },
)
DDL = "qty int, category string, ship_state string"
ROWS = [
    (1, "Socks", "NORTH"),
    (None, None, None),
    (3, "", ""),
    (4, "Décor", None),
    (5, "socks", None),
]


def test_encoding_matches_indexer_for_null_missing_and_unseen_inputs(spark):
    df = make_df(spark, DDL, ROWS)
    encoded = (
        LAYOUT.compact(df)
        .select(COMPACT_INPUTS_COLUMN, LAYOUT.plain(df, df.columns).alias("plain"))
        .toArrow()
    )
    np.testing.assert_array_equal(
        LAYOUT.compact_plain(encoded["plain"].combine_chunks()),
        encoded[COMPACT_INPUTS_COLUMN].to_pylist(),
    )


def test_trees_score_without_building_an_indexer(spark, monkeypatch):
    bins = FeatureBins([[], []], [3, 1])
    socks_bin = bins.edges[2] + 2
    stump = Tree(
        np.array([socks_bin, bins.count, bins.count]),
        np.array([1, 1, 2]),
        np.array([0.0, 10.0, 20.0]),
    )
    monkeypatch.delattr(FeatureLayout, "_index_labels")
    scored_df = TreeEnsemble(LAYOUT, bins, [stump], 1, 42, []).transform(
        make_df(spark, DDL, ROWS)
    )
    assert set(scored_df.collect()) == {
        (*row, 20.0 if row[1] == "Socks" else 10.0) for row in ROWS
    }
