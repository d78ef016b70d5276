"""Naive Bayes classifier that predicts a product's category from the words in its name.

The model is stored as two tables, so it scales to any number of words and categories. A name's category score is

    prior + n_known_words * per_word + the sum of the lifts of its words in that category,

where a word only has a lift in the categories it occurred in during training. Categories in which a name has no
lift are scored by the first two terms alone, so the best of them is computed once per known-word count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    avg,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    sort_array,
    struct,
    unhex,
    when,
)

from lakedock.catalog import DELIVERY_KEY
from lakedock.functions.rules import required
from lakedock.models.holdout import (
    TRAIN_CUTOFF_DATE,
    split_by_date,
    report_holdout_metric,
)
from lakedock.session import (
    Scratch,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from lakedock.sources import storage
from lakedock.sources.readers import read_parquet
from lakedock.sources.sinks import write_parquet
from lakedock.sources.tables import read_table, table_query

# Additive smoothing: the pseudocount for every word in every category.
_SMOOTHING = 0.5

# Added to every name, so that names with no known words fall back to the most frequent category.
_ANY_NAME_TOKEN = "<name>"

# Scores are summed as integer multiples of this unit, so that summation order cannot affect ties.
_FIXED_POINT_UNIT = 1e-9


def _extract_distinct_words(name: Column) -> Column:
    return sort_array(
        array_distinct(regexp_extract_all(lower(name), lit(r"[\p{L}\p{M}\p{N}]++"), 0))
    )


def _fixed_point_log(value: Column) -> Column:
    return F.round(log(value) / _FIXED_POINT_UNIT).cast("bigint")


def train(df: DataFrame, model_folder: str) -> None:
    """Train on the rows that have both a name and a category, and save the model to ``model_folder``.

    Names are deduplicated per category, so that incidental words from a frequently delivered
    product don't outweigh words shared by many products.
    """
    pairs = (
        df.filter(required("name", "category")).select("name", "category").distinct()
    )
    tokens = pairs.select(
        explode(
            array_append(_extract_distinct_words(col("name")), _ANY_NAME_TOKEN)
        ).alias("word"),
        "category",
    )
    word, count = col("word"), col("count")
    with Scratch(df.sparkSession):
        counts = materialize(tokens.groupBy("word", "category").count(), "word-counts")
        vocab_size = counts.select("word").distinct().count()
        if not vocab_size:
            raise ValueError("Cannot learn from rows with 0 different categories")

        n_names = F.sum(when(word == _ANY_NAME_TOKEN, count))
        per_word = _fixed_point_log(
            _SMOOTHING / (F.sum(count) + _SMOOTHING * vocab_size)
        )
        prior = (
            _fixed_point_log(n_names + _SMOOTHING)
            + _fixed_point_log(1 + n_names / _SMOOTHING)
            + per_word
        )
        categories = counts.groupBy("category").agg(
            prior.alias("prior"), per_word.alias("per_word")
        )
        write_parquet(categories, storage.join(model_folder, "categories"))
        lifts = counts.filter(word != _ANY_NAME_TOKEN).select(
            "word", "category", _fixed_point_log(1 + count / _SMOOTHING).alias("lift")
        )
        write_parquet(lifts, storage.join(model_folder, "words"))


def _top_category(score: Column) -> Column:
    """Aggregate to the highest score and its category. Ties go to the category that sorts last."""
    return F.max(struct(score.alias("score"), "category"))


def _predict_name_categories(names: DataFrame, model_folder: str) -> DataFrame:
    """Return the ``predicted_category`` for each ``_name_key`` in ``names``, based on its ``words`` column."""
    spark = names.sparkSession
    lifts, categories = (
        read_parquet(spark, storage.join(model_folder, table))
        for table in ("words", "categories")
    )
    vocabulary = materialize(lifts.select("word").distinct(), "vocabulary")
    known_words = names.select("_name_key", explode("words").alias("word")).join(
        vocabulary, "word", "left_semi"
    )
    known_words = materialize(known_words, "known-words")
    name_sizes = (
        names.select("_name_key")
        .join(known_words.groupBy("_name_key").count(), "_name_key", "left")
        .fillna(0)
    )
    name_sizes, metrics = materialize_with_metrics(
        name_sizes, "name-sizes", sizes=collect_set("count")
    )

    base_score = col("prior") + col("count") * col("per_word")
    sizes = explode(lit(sorted(metrics["sizes"])).cast("array<bigint>"))
    defaults = (
        categories.withColumn("count", sizes)
        .groupBy("count")
        .agg(_top_category(base_score).alias("default"))
    )
    best_with_lift = (
        known_words.join(lifts, "word")
        .groupBy("_name_key", "category")
        .agg(F.sum("lift").alias("lift"))
        .join(name_sizes, "_name_key")
        .join(categories, "category")
        .groupBy("_name_key")
        .agg(_top_category(base_score + col("lift")).alias("lifted"))
    )
    scored = name_sizes.join(materialize(defaults, "defaults"), "count").join(
        best_with_lift, "_name_key", "left"
    )
    return scored.select(
        "_name_key",
        greatest("default", "lifted")["category"].alias("predicted_category"),
    )


def predict(df: DataFrame, model_folder: str) -> DataFrame:
    """Return the rows that have a name, with the saved model's ``predicted_category``. Duplicate names are scored once."""
    words = _extract_distinct_words(col("name"))
    keyed_df = df.filter(required("name")).withColumn(
        "_name_key", unhex(md5(array_join(words, " ")))
    )
    with Scratch(df.sparkSession) as scratch:
        names = materialize(
            keyed_df.select("_name_key", words.alias("words")).distinct(), "names"
        )
        predictions = scratch.keep(
            _predict_name_categories(names, model_folder), "predictions"
        )
    return keyed_df.join(predictions, "_name_key").select(
        *df.columns, "predicted_category"
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of correct predictions among rows that have a category, or None if there are none."""
    return predictions.agg(
        avg((col("category") == col("predicted_category")).cast("int"))
    ).first()[0]


@table_query
def category_from_name(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    train_before: str = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train a category classifier on product names, and predict the holdout rows with the saved model.

    Writes ``model``, ``predictions`` and ``quality`` (the accuracy) to ``output``.
    """
    output = resolve_output_folder(spark, tables, output, "categories")
    model_folder = storage.join(output, "model")
    predictions_folder = storage.join(output, "predictions")
    train_df, holdout_df = split_by_date(
        read_table(spark, tables, "catalog_rows"), train_before
    )
    train(train_df, model_folder)

    with Scratch(spark):
        predictions = predict(
            holdout_df.select(*DELIVERY_KEY, "product_id", "name", "category"),
            model_folder,
        )
        write_parquet(predictions, predictions_folder)
    predictions = read_parquet(spark, predictions_folder, predictions.schema)
    report_holdout_metric(spark, output, "accuracy", accuracy(predictions))
    return predictions
