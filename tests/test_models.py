"""Tests for the models, evaluated on held-out data."""

import logging
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from lakedock import read_parquet
from lakedock.models import categories, delivery_norms, missing_images
from lakedock.models.holdout import TRAIN_CUTOFF_DATE, split_by_date
from lakedock.sources.tables import read_table
from tests.support import bag, create_df, make_raw_row, write_tables

MARCH = datetime(2024, 3, 1)


def area_under_roc(scores_and_labels):
    """Return the probability that a positive row scores above a negative one, counting ties as half."""
    negatives = sorted(
        score for score, is_positive in scores_and_labels if not is_positive
    )
    wins = [
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2
        for s, is_positive in scores_and_labels
        if is_positive
    ]
    return sum(wins) / len(wins) / len(negatives)


@pytest.fixture(params=["sf0.001", "sf0.01"])
def tables(request, data_dir):
    return str(data_dir / request.param)


def test_risk_model_beats_per_source_reject_rate_baseline(spark, tables, tmp_path):
    train_df, test_df = split_by_date(
        read_table(spark, tables, "catalog_rows"), TRAIN_CUTOFF_DATE
    )
    scored = missing_images.missing_image_risk(spark, tables, str(tmp_path)).collect()
    assert Counter(row[:3] for row in scored) == bag(
        test_df.select("source", "file_name", "product_id")
    )

    missing_flags = defaultdict(list)
    for source, image in train_df.select("source", "image").collect():
        missing_flags[source].append(image is None)
        missing_flags[None].append(image is None)
    reject_rates = {
        source: sum(flags) / len(flags) for source, flags in missing_flags.items()
    }
    baseline_auc = area_under_roc(
        [
            (reject_rates.get(row.source, reject_rates[None]), row.flag == "invalid")
            for row in scored
        ]
    )
    auc = area_under_roc([(row.risk, row.flag == "invalid") for row in scored])
    assert auc > baseline_auc
    assert read_parquet(
        spark, str(tmp_path / "quality")
    ).first().area_under_roc == pytest.approx(auc, abs=1e-9)

    masked_scores_df = missing_images.score(
        test_df.withColumn("image", lit(None).cast("string")), str(tmp_path / "model")
    )
    assert bag(masked_scores_df.select("risk")) == Counter(
        (row.risk,) for row in scored
    )


@pytest.mark.parametrize(
    "earlier", [[], [make_raw_row(product_id="1", image="x")], [make_raw_row()]]
)
def test_risk_is_valid_probability_with_single_class_or_empty_training_data(
    spark, tmp_path, earlier
):
    later = [
        make_raw_row(delivered_at=MARCH, source="unseen"),
        make_raw_row(delivered_at=MARCH, product_id="1", brand="", image="x"),
    ]
    scored = missing_images.missing_image_risk(
        spark, write_tables(tmp_path, catalog_rows=earlier + later)
    ).collect()
    assert len(scored) == 2 and all(0 < row.risk < 1 for row in scored)


def test_category_model_has_at_most_half_the_errors_of_majority_baseline(
    spark, tables, caplog
):
    train_df, test_df = split_by_date(
        read_table(spark, tables, "catalog_rows").filter("name IS NOT NULL"),
        TRAIN_CUTOFF_DATE,
    )
    with caplog.at_level(logging.INFO, "lakedock"):
        predictions_df = categories.category_from_name(spark, tables)
    assert bag(predictions_df.drop("predicted_category")) == bag(
        test_df.select(predictions_df.columns[:-1])
    )

    label_counts = Counter(
        row.category for row in train_df.filter("category IS NOT NULL").collect()
    )
    rows = predictions_df.collect()
    assert {row.predicted_category for row in rows} <= set(label_counts)
    labeled_rows = [row for row in rows if row.category is not None]
    n_errors = sum(row.predicted_category != row.category for row in labeled_rows)
    assert (
        n_errors
        <= sum(
            row.category != label_counts.most_common(1)[0][0] for row in labeled_rows
        )
        / 2
    )
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(
        1 - n_errors / len(labeled_rows)
    )


def test_predicted_category_depends_only_on_name_tokens(spark, tmp_path):
    train_rows = [
        ("red phone", "phones"),
        ("blue phone", "phones"),
        ("old phone", "phones"),
        ("red kettle", ""),
    ]
    categories.train(
        create_df(spark, train_rows, "name string, category string"), str(tmp_path)
    )
    names = [
        ("KETTLE, new",),
        ("kettle",),
        ("x " * 20_000 + "kettle",),
        ("",),
        ("???",),
        ("unheard of",),
        (None,),
    ]
    predictions_df = categories.predict(
        create_df(spark, names, "name string"), str(tmp_path)
    )
    assert bag(predictions_df) == Counter(
        (*name, label) for name, label in zip(names, [""] * 3 + ["phones"] * 3)
    )


def test_category_model_distinguishes_tokens_across_40k_categories(spark, tmp_path):
    df = spark.range(40_000).selectExpr(
        "concat('item', id, ' shelf', id % 5000) AS name", "string(id) AS category"
    )
    categories.train(df, str(tmp_path))
    assert categories.accuracy(categories.predict(df, str(tmp_path))) == 1


def test_risk_and_category_models_score_all_edge_case_rows(spark, awkward):
    train_df, test_df = split_by_date(
        read_table(spark, awkward, "catalog_rows"), TRAIN_CUTOFF_DATE
    )
    risks = [
        row.risk for row in missing_images.missing_image_risk(spark, awkward).collect()
    ]
    assert len(risks) == test_df.count() and all(0 <= risk <= 1 for risk in risks)

    predictions = bag(
        categories.category_from_name(spark, awkward).select("predicted_category")
    )
    assert predictions.total() == test_df.filter("name IS NOT NULL").count()
    assert set(predictions) <= set(
        bag(
            train_df.filter("name IS NOT NULL AND category IS NOT NULL").select(
                "category"
            )
        )
    )


def test_category_model_rejects_empty_training_data(spark, empty_tables):
    with pytest.raises(ValueError, match="0 different categories"):
        categories.category_from_name(spark, empty_tables)


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    """Two sources with very different baselines deliver daily; four deliveries are anomalous for their source."""
    rng = random.Random(2)

    def make_delivery(source, day, size=1.0, hours=0, no_price=0.02):
        baseline_row_count, hour, null_image_rate = {
            "large": (300, 6, 0.05),
            "small": (40, 18, 0.5),
        }[source]
        delivered_at = MARCH + timedelta(
            days=day, hours=hour + hours, minutes=rng.randrange(30)
        )
        return [
            make_raw_row(
                source=source,
                file_name=f"{day}.csv",
                delivered_at=delivered_at,
                price=None if rng.random() < no_price else "1",
                image=None if rng.random() < null_image_rate else "x",
            )
            for _ in range(int(baseline_row_count * size * rng.uniform(0.9, 1.1)))
        ]

    anomalies = {
        ("large", 10): {"size": 0.01},
        ("small", 20): {"no_price": 0.9},
        ("large", 75): {},
        ("small", 59): {"hours": 60},
    }
    source_days = [
        (source, day) for source in ("large", "small") for day in range(60)
    ] + [("large", 75)]
    rows = [
        row
        for key in source_days
        for row in make_delivery(*key, **anomalies.get(key, {}))
    ]
    tables = write_tables(tmp_path / "tables", catalog_rows=rows)
    ranked = sorted(
        delivery_norms.unusual_deliveries(
            spark, tables, str(tmp_path / "norms")
        ).collect()
    )

    assert [row.rank for row in ranked] == list(range(1, len(source_days) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert {
        (row.source, row.file_name, row.reason, row.direction)
        for row in ranked
        if row.unusual
    } == {
        ("large", "10.csv", "size", "low"),
        ("small", "20.csv", "null_price", "high"),
        ("large", "75.csv", "pause", "high"),
        ("small", "59.csv", "pause", "high"),
    }

    incoming_df = create_df(
        spark,
        [*make_delivery("large", 80, hours=12), make_raw_row(source="new")],
        "catalog_rows",
    )
    baselines_df = read_parquet(spark, str(tmp_path / "norms"))
    scored_df = delivery_norms.score_deliveries(
        delivery_norms.extract_delivery_features(incoming_df), baselines_df
    )
    scores = {row.source: row for row in scored_df.collect()}
    assert (set(scores), scores["large"].reason) == ({"large", "new"}, "time_of_day")


@pytest.mark.parametrize("fixture", ["awkward", "empty_tables"])
def test_every_delivery_gets_a_finite_score(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    ranked_df = delivery_norms.unusual_deliveries(spark, tables)
    assert bag(ranked_df.select("source", "file_name")) == bag(
        read_table(spark, tables, "catalog_rows")
        .select("source", "file_name")
        .distinct()
    )
    assert all(0 <= row.score < float("inf") for row in ranked_df.collect())
