"""Versioned storage for fitted models and the feature layouts they need for scoring."""

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from threading import Lock

from pyspark.ml import Model, regression
from pyspark.sql import DataFrame, SparkSession

from tillcast.models.layout import FeatureLayout
from tillcast.models.trees import TreeEnsemble
from tillcast.sources.files import Journal


@dataclass
class FittedModel:
    """A stored regressor. ``kind`` is its class name; ``fingerprint`` identifies its training data and settings."""

    name: str
    kind: str
    path: str
    layout: FeatureLayout
    fingerprint: str
    loaded: Model | TreeEnsemble | None = field(default=None, repr=False, compare=False)
    _loading: Lock = field(default_factory=Lock, repr=False, compare=False)

    @property
    def regressor(self) -> Model | TreeEnsemble:
        """The underlying model, loaded lazily on first access."""
        with self._loading:
            if self.loaded is None:
                model_class = (
                    TreeEnsemble
                    if self.kind == TreeEnsemble.__name__
                    else getattr(regression, self.kind)
                )
                self.loaded = model_class.load(self.path)
        return self.loaded

    def add_prediction(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as ``output_col`` to a DataFrame that already has a ``features`` vector."""
        return self.regressor.transform(encoded_df).withColumnRenamed(
            "prediction", output_col
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Missing features and unseen categories are encoded as 0."""
        if isinstance(self.regressor, TreeEnsemble):
            return self.regressor.transform(df)
        return self.add_prediction(self.layout.encode(df), "prediction").drop(
            "features"
        )


def get_shared_layout(models: Iterable[FittedModel]) -> FeatureLayout:
    """Return the feature layout shared by the models, raising ValueError if their layouts differ."""
    first, *others = models
    if any(other.layout != first.layout for other in others):
        raise ValueError("these models were trained on different input layouts")
    return first.layout


def score_with_models(df: DataFrame, models: Iterable[FittedModel]) -> DataFrame:
    """Return each row once per model, with ``model_name`` and ``prediction``. The input is read and encoded once."""
    models = list(models)
    scored_df = get_shared_layout(models).encode(df)
    for model in models:
        scored_df = model.add_prediction(scored_df, model.name)
    return scored_df.unpivot(
        df.columns, [model.name for model in models], "model_name", "prediction"
    )


class ModelStore:
    """A directory of named, versioned models. Each save adds a version, and loading returns the latest."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._newest: dict[str, FittedModel] = {}

    def _versions(self, name: str) -> Journal:
        return Journal(self._spark, f"{self._path}/{name}/_versions")

    def save(
        self,
        name: str,
        regressor: Model | TreeEnsemble,
        layout: FeatureLayout,
        fingerprint: str,
    ) -> FittedModel:
        """Save a new model version. It becomes visible only once it is fully written."""
        version_dir = uuid.uuid4().hex
        regressor.save(f"{self._path}/{name}/{version_dir}")
        self._versions(name).append(
            {
                "kind": type(regressor).__name__,
                "folder": version_dir,
                "layout": asdict(layout),
                "fingerprint": fingerprint,
            }
        )
        saved_model = self.load(name)
        saved_model.loaded = regressor
        return saved_model

    def load(self, name: str) -> FittedModel | None:
        """Return the latest version of the named model, or None. Each version is loaded only once per store."""
        entry = self._versions(name).latest()
        if entry is None:
            return None
        path = f"{self._path}/{name}/{entry['folder']}"
        model = FittedModel(
            name,
            entry["kind"],
            path,
            FeatureLayout(**entry["layout"]),
            entry["fingerprint"],
        )
        if self._newest.get(name) != model:
            self._newest[name] = model
        return self._newest[name]
