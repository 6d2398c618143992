"""Configuration and training of the four regression models."""

import hashlib
import json
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.models.boosting import fit_boosted_trees
from tillcast.models.dataset import Dataset
from tillcast.models.forest import fit_random_forest
from tillcast.models.store import FittedModel, ModelStore
from tillcast.models.trees import TrainingRows
from tillcast.session import Result, run_concurrently

log = logging.getLogger(__name__)

LINEAR = "linear_regression"
TREE = "decision_tree"
FOREST = "random_forest"
BOOSTED = "boosted_trees"
ALL_MODELS = (LINEAR, TREE, FOREST, BOOSTED)
ENSEMBLES = (FOREST, BOOSTED)

# Each extra task sends one more histogram per tree node, which costs about as much as processing this many rows.
TASK_OVERHEAD_ROWS = 3_000
MAX_ROWS_PER_TASK = 1_000_000

# The split search runs one task per data partition and is expensive even for small datasets.
MIN_TASKS = 4

# MLlib's normal equation solver supports at most this many features.
MAX_LINEAR_INPUTS = 4096


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of the four regressors."""

    seed: int = 42
    tree_depth: int = 8
    tree_leaf_rows: int = 10
    forest_trees: int = 200
    forest_depth: int = 12
    forest_leaf_rows: int = 5
    boosting_rounds: int = 300
    boosting_depth: int = 6
    learning_rate: float = 0.05
    boosting_row_share: float = 0.8
    boosting_input_share: float = 0.8

    def estimator(self, name: str) -> Estimator:
        """Build the MLlib estimator for one of ``ALL_MODELS``. For ensembles, it only carries the hyperparameters."""
        if name == LINEAR:
            # Full one-hot encodings are collinear. A tiny ridge penalty makes the solution unique.
            return LinearRegression(solver="normal", regParam=1e-6)
        if name == TREE:
            return DecisionTreeRegressor(
                maxDepth=self.tree_depth,
                minInstancesPerNode=self.tree_leaf_rows,
                seed=self.seed,
            )
        if name == FOREST:
            return RandomForestRegressor(
                numTrees=self.forest_trees,
                maxDepth=self.forest_depth,
                minInstancesPerNode=self.forest_leaf_rows,
                featureSubsetStrategy="all",
                seed=self.seed,
            )
        if name == BOOSTED:
            # MLlib's first tree is the initial estimate and has full weight, so it does not count as a round.
            # Later trees are fitted to twice the residual, so halving the step size gives the configured learning rate.
            return GBTRegressor(
                maxIter=self.boosting_rounds + 1,
                maxDepth=self.boosting_depth,
                stepSize=self.learning_rate / 2,
                subsamplingRate=self.boosting_row_share,
                featureSubsetStrategy=str(float(self.boosting_input_share)),
                seed=self.seed,
            )
        raise InputError(f"unknown model {name!r}; choose from {', '.join(ALL_MODELS)}")


DEFAULT_SETTINGS = ModelSettings()


def build_design_matrix(data: Dataset) -> DataFrame:
    """Encode the training data as key columns, ``features`` and ``label``."""
    return data.layout.encode(data.train).select(
        *data.keys, "features", F.col(data.target).alias("label")
    )


def _task_count(data: Dataset) -> int:
    required_tasks = math.ceil(data.train_rows / MAX_ROWS_PER_TASK)
    optimal_tasks = math.ceil(math.sqrt(data.train_rows / TASK_OVERHEAD_ROWS))
    return max(required_tasks, optimal_tasks)


def _repartition_for_trees(data: Dataset) -> DataFrame:
    """Repartition the design matrix evenly. Training rereads the shuffle output, so no disk copy is needed.

    Seeded sampling depends on partitioning and row order. Both are determined by the data alone, so the
    same data produces the same trees on any cluster.
    """
    partitioned_df = build_design_matrix(data).repartition(
        max(_task_count(data), MIN_TASKS), *data.keys
    )
    return partitioned_df.sortWithinPartitions(*data.keys).drop(*data.keys)


def fit_least_squares(
    data: Dataset, settings: ModelSettings = DEFAULT_SETTINGS
) -> Model:
    """Fit the linear model, raising `InputError` if the least-squares solution cannot be computed."""
    num_features = len(data.layout.names)
    if num_features > MAX_LINEAR_INPUTS:
        raise InputError(
            f"{LINEAR} takes at most {MAX_LINEAR_INPUTS:,} inputs, not {num_features:,}; merge rare labels"
        )
    regressor = settings.estimator(LINEAR).fit(build_design_matrix(data))
    # MLlib falls back to an iterative solver only if rounding has made the normal equations singular.
    if regressor.summary.totalIterations >= regressor.getMaxIter():
        raise InputError(
            f"{LINEAR} found no least-squares solution; the inputs are too ill-conditioned"
        )
    return regressor


def _extract_params(estimator: Estimator) -> dict:
    return {param.name: value for param, value in estimator.extractParamMap().items()}


def _fingerprint(data: Dataset, estimator: Estimator) -> str:
    payload = [
        data.checksum,
        data.train_rows,
        data.layout.names,
        _extract_params(estimator),
    ]
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()


def planned_fits(
    data: Dataset,
    store: ModelStore,
    model_names: Sequence[str] = ALL_MODELS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> dict[str, Callable[[], FittedModel]]:
    """Return a callable per model name that fits the model on the training data and saves it to the store."""
    estimators = {name: settings.estimator(name) for name in model_names}
    tree_train_df = _repartition_for_trees(data) if TREE in model_names else None
    num_tasks = _task_count(data)
    get_binned_rows = cache(partial(TrainingRows.of, data, num_tasks))

    def fit(name: str) -> FittedModel:
        log.info("fitting %s to %s rows", name, f"{data.train_rows:,}")
        estimator = estimators[name]
        if name == LINEAR:
            regressor = fit_least_squares(data, settings)
        elif name == FOREST:
            regressor = fit_random_forest(
                data, estimator, num_tasks, get_binned_rows(estimator.getMaxBins())
            )
        elif name == BOOSTED:
            regressor = fit_boosted_trees(
                data, estimator, num_tasks, get_binned_rows(estimator.getMaxBins())
            )
        else:
            regressor = estimator.fit(tree_train_df)
        return store.save(name, regressor, data.layout, _fingerprint(data, estimator))

    return {name: partial(fit, name) for name in model_names}


def run_fits(
    spark: SparkSession, fits: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the fits concurrently, except for boosting, which runs on its own afterwards.

    Boosting launches many short jobs that each need every core. Alongside other work, its cached partitions would
    be skewed towards whichever executors were free, and every later job would take several waves of tasks.
    """
    results = run_concurrently(
        spark, {name: fit for name, fit in fits.items() if name != BOOSTED}
    )
    return {
        name: fit() if name == BOOSTED else results[name] for name, fit in fits.items()
    }


def train_models(
    data: Dataset,
    store: ModelStore,
    model_names: Sequence[str] = ALL_MODELS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> dict[str, FittedModel]:
    """Train and save the named models by running their `planned_fits`."""
    return run_fits(
        data.rows.sparkSession, planned_fits(data, store, model_names, settings)
    )


def load_or_train(
    data: Dataset,
    store: ModelStore,
    model_names: Sequence[str] = ALL_MODELS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> dict[str, FittedModel]:
    """Reuse stored models trained on the same data with the same settings, and train the missing or stale ones."""
    fingerprints = {
        name: _fingerprint(data, settings.estimator(name)) for name in model_names
    }
    models = {name: store.load(name) for name in model_names}
    stale_names = [
        name
        for name, model in models.items()
        if model is None or model.fingerprint != fingerprints[name]
    ]
    for name in sorted(models.keys() - stale_names):
        log.info("reusing the stored %s", name)
    if stale_names:
        models |= train_models(data, store, stale_names, settings)
    return models
