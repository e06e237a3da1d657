"""Train linear models on named features, handling nulls, unseen categories and empty training data.

Every category value in the training data gets its own coefficient, regardless of cardinality or frequency.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit

from tenorbook.functions.numbers import null_to_zero
from tenorbook.sources.outputs import OutputFolder

# CountVectorizer's default vocabSize would keep only the most frequent category values.
_MAX_INT32 = 2**31 - 1

_FEATURE_PREFIX = "input_"


def build_feature_columns(
    numeric: Mapping[str, Column], categorical: Mapping[str, Column]
) -> list[Column]:
    """Build feature columns for training and scoring. Numeric nulls become 0; categorical nulls get their own token."""
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in categorical.items()
    ]
    return [
        *[
            null_to_zero(value.cast("double")).alias(_FEATURE_PREFIX + name)
            for name, value in numeric.items()
        ],
        array(*tokens).alias("categories"),
    ]


def _fit_pipeline(estimator: Estimator, training_data: DataFrame) -> PipelineModel:
    numeric_cols = [
        name for name in training_data.columns if name.startswith(_FEATURE_PREFIX)
    ]
    training_data = training_data.select(
        *numeric_cols, "categories", col("label").cast("double")
    )
    if training_data.isEmpty():
        # With no history to train on, fit an uninformative model on one placeholder row per label (0 and 1).
        placeholder_cols = [
            *[lit(0.0) for _ in numeric_cols],
            array(lit("none")),
            col("id").cast("double"),
        ]
        training_data = (
            training_data.sparkSession.range(2)
            .select(*placeholder_cols)
            .toDF(*training_data.columns)
        )
    stages = [
        CountVectorizer(
            inputCol="categories", outputCol="category_flags", vocabSize=_MAX_INT32
        ),
        VectorAssembler(
            inputCols=[*numeric_cols, "category_flags"], outputCol="features"
        ),
        estimator,
    ]
    return Pipeline(stages=stages).fit(training_data)


def fit_and_save_classifier(
    training_data: DataFrame, outputs: OutputFolder, name: str
) -> None:
    """Fit a logistic regression of the boolean ``label`` on the features and save it, overwriting any existing model."""
    model = _fit_pipeline(
        LogisticRegression(regParam=0.003, maxIter=25, tol=1e-5), training_data
    )
    model.write().overwrite().save(outputs.claim(name))


def fit_regressor(training_data: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ``label`` on the features using L-BFGS, which scales to any number of features."""
    return _fit_pipeline(
        LinearRegression(regParam=0.001, solver="l-bfgs"), training_data
    )


def with_probability(df: DataFrame, outputs: OutputFolder, name: str) -> DataFrame:
    """Score rows with the saved classifier and add the positive-class ``probability``."""
    scored = PipelineModel.load(outputs.path(name)).transform(df)
    return scored.withColumn("probability", vector_to_array(col("probability"))[1])
