"""Saved linear models, stored as table rows and scored with a column expression.

Unlike ``Model.transform``, an expression can run inside a forecast's fold and can apply a
different model to each row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import LABEL_COLUMNS, NUMERIC_INPUTS
from tillcast.errors import InputError
from tillcast.functions.arrays import make_struct
from tillcast.functions.numeric import sum_columns
from tillcast.models.store import FittedModel
from tillcast.operators.movement import (
    broadcast_if_small,
    collect_at_most,
    estimate_size_bytes,
)
from tillcast.sources.tables import MODEL_WEIGHTS

# Name of the saved linear model used in production.
CHAMPION = "champion"

MAX_MODELS = 10_000


@dataclass(frozen=True)
class ModelTable:
    """The available model ``names`` and a table with one row per ``model_name``, holding its weights in ``model``."""

    rows: DataFrame
    names: Sequence[str]

    def require(self, model_name: str) -> None:
        """Raise if the model does not exist, since an unknown model would predict 0 for every row."""
        if model_name not in self.names:
            raise InputError(
                f"there is no saved model {model_name!r}; choose from {', '.join(self.names)}"
            )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join on ``model_name`` to add the ``model`` column, which is null for unmatched rows."""
        return df.join(self.rows, "model_name", "left")

    def attach_each(self, df: DataFrame, model_names: Sequence[str]) -> DataFrame:
        """Explode each row into one row per given model, adding ``model_name`` and ``model``."""
        return self.attach(
            df.withColumn(
                "model_name", F.explode(F.lit(list(model_names)).cast("array<string>"))
            )
        )

    def predict(self, features: Column | None = None) -> Column:
        """Return the attached model's prediction for a feature struct, defaulting to the row's own columns."""
        return _linear_score(
            F.col("model"),
            F.struct(*NUMERIC_INPUTS, *LABEL_COLUMNS) if features is None else features,
        )


def build_linear_models(weights_df: DataFrame) -> ModelTable:
    """Build a `ModelTable` from rows of ``model_name``, ``feature`` and ``weight``.

    A prediction is the intercept plus the weighted sum of the features. Null inputs, unseen categorical
    values, unknown features and missing weights contribute 0.
    """
    feature = F.col("feature")
    weight = F.col("weight")

    def build_weight_map(column: str) -> Column:
        prefix = f"{column}_"
        entry = F.struct(F.substr(feature, F.lit(len(prefix) + 1)), weight)
        return F.map_from_entries(
            F.collect_set(F.when(feature.startswith(prefix), entry))
        )

    model_struct = make_struct(
        **{
            name: F.max(F.when(feature == name, weight))
            for name in ("intercept", *NUMERIC_INPUTS)
        },
        **{column: build_weight_map(column) for column in LABEL_COLUMNS},
    )
    by_model = weights_df.filter(F.isnotnull("model_name")).groupBy("model_name")
    bytes_by_model = dict(
        collect_at_most(
            by_model.agg(estimate_size_bytes(weights_df)), MAX_MODELS, "models"
        )
    )
    return ModelTable(
        broadcast_if_small(
            by_model.agg(model_struct.alias("model")), sum(bytes_by_model.values())
        ),
        sorted(bytes_by_model),
    )


def extract_weights(spark: SparkSession, model: FittedModel) -> DataFrame:
    """Convert a fitted linear regression to weight rows that `build_linear_models` can load as a saved model."""
    regressor = model.regressor
    weights = {
        "intercept": regressor.intercept,
        **dict(zip(model.layout.names, regressor.coefficients)),
    }
    rows = [(model.name, feature, float(weight)) for feature, weight in weights.items()]
    return spark.createDataFrame(rows, MODEL_WEIGHTS.ddl)


def _linear_score(model: Column, features: Column) -> Column:
    terms = [
        model["intercept"],
        *(model[name] * features[name] for name in NUMERIC_INPUTS),
        *(
            F.try_element_at(model[column], features[column])
            for column in LABEL_COLUMNS
        ),
    ]
    return sum_columns(F.zeroifnull(term) for term in terms)
