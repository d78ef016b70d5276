"""Predict the probability that a listing arrives without an image, to target photo requests.

A logistic regression on a listing's source, brand, category and null columns gives an initial estimate.
This is then adjusted using the product's history, since products that lacked an image usually do so again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, lower, when

from lakedock.catalog import CATALOG_COLUMNS, DELIVERY_KEY, INVALID, PRODUCT_KEY
from lakedock.functions.rules import has_image, validity_counts
from lakedock.functions.text import strip_blanks
from lakedock.models.holdout import (
    TRAIN_CUTOFF_DATE,
    split_by_date,
    report_holdout_metric,
)
from lakedock.operators.skew import SkewedKeys
from lakedock.operators.split import with_flag
from lakedock.session import materialize, resolve_output_folder
from lakedock.sources import storage
from lakedock.sources.readers import read_parquet
from lakedock.sources.sinks import write_parquet
from lakedock.sources.tables import read_table, table_query

# Features are hashed into this many buckets, which fixes the model size.
_NUM_FEATURES = 2**14

# The standard deviation of the prior on each coefficient, in log-odds. Keeps coefficients of rare values near zero.
_PRIOR_STDDEV = 0.5

# The weight of the regression estimate, as an equivalent number of rows of product history.
_SMOOTHING_ROWS = 1.0


def _feature_columns() -> dict[str, Column]:
    null_columns = (
        when(col(name).isNull(), name) for name in CATALOG_COLUMNS if name != "image"
    )
    return {
        "_source": col("source"),
        "_brand": lower(strip_blanks(col("brand"))),
        "_category": lower(strip_blanks(col("category"))),
        "_empty": concat_ws(",", *null_columns),
    }


def train(df: DataFrame, model_folder: str) -> None:
    """Train on the raw rows in ``df`` and save the model to ``model_folder``."""
    features = _feature_columns()
    weighted_df = (
        df.withColumns({**features, "label": (~has_image()).cast("double")})
        .groupBy(*features, "label")
        .agg(count("*").cast("double").alias("weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit finite when the input is empty or has only one class.
    prior = df.sparkSession.range(2).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    examples = materialize(
        weighted_df.unionByName(prior, allowMissingColumns=True).hint("rebalance"),
        "examples",
    )
    total_weight = examples.agg(F.sum("weight")).first()[0]

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (total_weight * _PRIOR_STDDEV**2),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, regression]).fit(examples).write().overwrite().save(
        storage.join(model_folder, "traits")
    )

    product_history = (
        df.filter(col("product_id").isNotNull())
        .groupBy(*PRODUCT_KEY)
        .agg(*validity_counts(has_image()))
    )
    write_parquet(
        product_history.drop("n_valid"), storage.join(model_folder, "products")
    )


def score(df: DataFrame, model_folder: str) -> DataFrame:
    """Add a ``risk`` column using the saved model. The image column of ``df`` does not affect the score."""
    model = PipelineModel.load(storage.join(model_folder, "traits"))
    product_history = read_parquet(
        df.sparkSession, storage.join(model_folder, "products")
    )
    estimates = model.transform(df.withColumns(_feature_columns())).select(
        *df.columns, vector_to_array("probability")[1].alias("_estimate")
    )
    n_invalid = coalesce("n_invalid", lit(0))
    n_rows = coalesce("n_rows", lit(0))
    risk = (n_invalid + col("_estimate") * _SMOOTHING_ROWS) / (n_rows + _SMOOTHING_ROWS)
    joined_df = SkewedKeys(df, PRODUCT_KEY).join(estimates, product_history, "left")
    return joined_df.select(*df.columns, risk.alias("risk"))


def area_under_roc(scored_df: DataFrame) -> float:
    """Return the ROC AUC of ``risk``, treating rows flagged invalid as the positive class."""
    grouped = scored_df.groupBy(
        "risk", (col("flag") == INVALID).cast("double").alias("label")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    return evaluator.evaluate(grouped.count())


@table_query
def missing_image_risk(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    train_before: str = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train a model to predict missing images, and score the holdout rows with the saved model.

    Writes ``model``, ``scores`` and ``quality`` (the area under the ROC curve) to ``output``.
    """
    output = resolve_output_folder(spark, tables, output, "missing-images")
    model_folder = storage.join(output, "model")
    scores_folder = storage.join(output, "scores")
    train_df, holdout_df = split_by_date(
        read_table(spark, tables, "catalog_rows"), train_before
    )
    train(train_df, model_folder)

    scored_df = with_flag(score(holdout_df, model_folder), has_image()).select(
        *DELIVERY_KEY, "product_id", "flag", "risk"
    )
    n_scored = write_parquet(scored_df, scores_folder)
    scored_df = read_parquet(spark, scores_folder, scored_df.schema)
    report_holdout_metric(
        spark, output, "area_under_roc", area_under_roc(scored_df) if n_scored else None
    )
    return scored_df
