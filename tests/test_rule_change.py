from dataclasses import replace
from datetime import datetime

import pytest

from lakedock import (
    ReconciliationError,
    change_rule,
    publish_rows,
    read_zone,
    roll_back,
    rules_in_force,
)
from lakedock.sources import zones
from tests.support import (
    bag,
    list_data_files,
    snapshot_files,
    create_df,
    make_raw_row,
    sides,
    with_unreachable_folder,
)

# Each product is named after its non-null columns.
PRODUCTS = {
    "both": ("x", "1"),
    "image": ("x", None),
    "price": (None, ""),
    "none": (None, None),
}
MONTHS = {
    "jan": datetime(2024, 1, 31, 23, 59),
    "feb": datetime(2024, 2, 1),
    "mar": datetime(2024, 3, 1),
}
BY_IMAGE = {"both", "image"}
BY_PRICE = {"both", "price"}
BY_BOTH = {"both"}


def publish(spark, lake, *months):
    rows = [
        make_raw_row(
            file_name=month,
            delivered_at=MONTHS[month],
            product_id=product,
            image=image,
            price=price,
        )
        for month in months
        for product, (image, price) in PRODUCTS.items()
    ]
    publish_rows(create_df(spark, rows, "catalog_rows").coalesce(1), lake)


def get_valid_products_by_month(spark, lake):
    """Return each month's valid products, asserting that every product is either valid or invalid exactly once."""
    records = sides(spark, lake)
    months = [month for month in MONTHS if any(row[1] == month for row in records)]
    assert sorted(row[1:3] for row in records.elements()) == sorted(
        (m, p) for m in months for p in PRODUCTS
    )
    return [
        {
            product
            for _, name, product, flag in records
            if (name, flag) == (month, "valid")
        }
        for month in months
    ]


@pytest.fixture
def lake(lake, monkeypatch):
    monkeypatch.setattr(zones, "ROWS_PER_PART", len(PRODUCTS))
    return replace(lake, audit=None)


def test_failed_rule_change_is_not_visible_and_retry_preserves_newer_data(spark, lake):
    def apply_change(target_lake):
        return change_rule(
            spark, target_lake, "priced", ["Image", "price"], "2024-02-01", "2024-03-01"
        )

    publish(spark, lake, "jan", "feb")
    with pytest.raises(Exception, match="offline"):
        apply_change(with_unreachable_folder(lake, "invalid"))
    assert (
        len(list_data_files(lake.valid)) == 3
        and get_valid_products_by_month(spark, lake) == [BY_IMAGE] * 2
    )
    publish(spark, lake, "mar")
    files_before = set(read_zone(spark, lake, "valid").inputFiles())
    raw_snapshot = snapshot_files(lake.raw)

    assert apply_change(lake) == 1 and get_valid_products_by_month(spark, lake) == [
        BY_IMAGE,
        BY_BOTH,
        BY_IMAGE,
    ]
    assert (
        len(files_before - set(read_zone(spark, lake, "valid").inputFiles())) == 1
        and snapshot_files(lake.raw) == raw_snapshot
    )
    output_snapshot = snapshot_files(lake.valid, lake.invalid, lake.manifest)
    assert (
        apply_change(lake) == 0
        and snapshot_files(lake.valid, lake.invalid, lake.manifest) == output_snapshot
    )
    assert [roll_back(spark, lake, "priced") for _ in range(2)] == [1, 0]
    assert get_valid_products_by_month(spark, lake) == [BY_IMAGE] * 3


def test_rollback_preserves_later_changes_and_corrections(spark, lake):
    publish(spark, lake, *MONTHS)
    assert change_rule(spark, lake, "first", ["price"]) == 3
    assert (
        change_rule(spark, lake, "second", ["image", "price"], since="2024-02-01") == 2
    )
    publish(spark, lake, "mar")
    assert get_valid_products_by_month(spark, lake) == [BY_PRICE, BY_BOTH, BY_IMAGE]
    active_rules_df = rules_in_force(spark, lake).selectExpr(
        "file_name", "change", "array_join(required, ' ')"
    )
    assert set(bag(active_rules_df)) == {
        ("jan", "first", "price"),
        ("feb", "second", "image price"),
        ("mar", None, "image"),
    }
    assert roll_back(spark, lake, "first") == 2
    assert get_valid_products_by_month(spark, lake) == [BY_IMAGE, BY_BOTH, BY_IMAGE]


def test_rule_change_rejects_unknown_column_and_incomplete_raw_data(spark, lake):
    publish(spark, lake, "jan", "feb")
    with pytest.raises(ValueError, match="grade"):
        change_rule(spark, lake, "graded", ["grade"])
    list_data_files(lake.raw)[0].unlink()
    with pytest.raises(ReconciliationError, match="shop/jan is incomplete"):
        change_rule(spark, lake, "priced", ["price"])
    assert get_valid_products_by_month(spark, lake) == [BY_IMAGE] * 2
