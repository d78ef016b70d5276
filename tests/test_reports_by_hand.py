"""Test each report against hand-computed results on small inputs with ties, nulls and duplicates."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from lakedock.queries import get_table_queries
from tests.support import HEADER, bag, make_raw_row, write_tables


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def second(offset_seconds):
    return day(1) + timedelta(seconds=offset_seconds)


def row(file_name, day_of_month, product_id, image, **overrides):
    return make_raw_row(
        file_name=file_name,
        delivered_at=day(day_of_month),
        product_id=product_id,
        image=image,
        **overrides,
    )


def make_event(run_id, stage, offset_seconds, status="ok", n_rows=None, file_name="a"):
    return (
        run_id,
        "shop",
        file_name,
        stage,
        status,
        n_rows,
        None,
        second(offset_seconds),
    )


def entry(offset_seconds, message, level="INFO"):
    return f"2024-01-01 00:00:{offset_seconds:02d},000 - {level} - {message}"


@pytest.fixture
def check(spark, tmp_path):
    def assert_report_equals(report_name, expected, **tables):
        assert bag(
            get_table_queries()[report_name](spark, write_tables(tmp_path, **tables))
        ) == Counter(expected)

    return assert_report_equals


# Product 1 has two images and a reject in one delivery, then loses its image, regains it and loses it again.
PRODUCTS = [
    row("a", 1, "1", "x"),
    row("a", 1, "1", "y"),
    row("a", 1, "1", None),
    row("b", 2, "1", None),
    row("b", 2, "1", None),
    row("c", 3, "1", "y"),
    row("c", 3, "1", None),
    row("d", 4, "1", None),
    row("e", 5, "1", None),
    row("b", 2, "1", None, source="other"),
    row("b", 2, None, None),
    row("a", 1, None, "z"),
]


def test_image_history(check):
    expected = [
        ("shop", "1", day(1), day(2), "y", "valid"),
        ("shop", "1", day(2), day(3), None, "invalid"),
        ("shop", "1", day(3), day(4), "y", "valid"),
        ("shop", "1", day(4), None, None, "invalid"),
        ("other", "1", day(2), None, None, "invalid"),
    ]
    check("image_history", expected, catalog_rows=PRODUCTS)


def test_image_backfill_uses_only_strictly_earlier_rows_from_same_source(check):
    expected = [
        ("shop", "a", day(1), "1", None, None),
        *[("shop", "b", day(2), "1", "y", day(1))] * 2,
        ("shop", "c", day(3), "1", "y", day(1)),
        ("shop", "d", day(4), "1", "y", day(3)),
        ("shop", "e", day(5), "1", "y", day(3)),
        ("other", "b", day(2), "1", None, None),
        ("shop", "b", day(2), None, None, None),
    ]
    check("image_backfill", expected, catalog_rows=PRODUCTS)


def test_valid_row_with_same_timestamp_resolves_reject(check):
    expected = [
        ("shop", "1", day(4), day(5), 2, day(3)),
        ("other", "1", day(2), day(2), 1, None),
    ]
    check("open_rejects", expected, catalog_rows=PRODUCTS)


def test_delivery_changes(check):
    expected = [
        ("shop", "a", 1, 0, 0, 0, 0),
        ("shop", "b", 0, 1, 0, 0, 1),
        ("shop", "c", 0, 1, 0, 1, 0),
        ("shop", "d", 0, 1, 0, 0, 1),
        ("shop", "e", 0, 0, 1, 0, 0),
        ("other", "b", 1, 0, 0, 0, 0),
    ]
    check("delivery_changes", expected, catalog_rows=PRODUCTS)


def test_repeated_product_ids(check):
    expected = [
        ("shop", "a", "1", 3, 3, True),
        ("shop", "b", "1", 2, 1, False),
        ("shop", "c", "1", 2, 2, True),
    ]
    check("repeated_product_ids", expected, catalog_rows=PRODUCTS)


def test_uncommitted_deliveries_matches_archive_on_source_and_file_name(check):
    archived = [("shop", name, day(9), 1) for name in "bcde"] + [
        ("other", "a", day(9), 1)
    ]
    expected = [("shop", "a", day(1), 4, 3), ("other", "b", day(2), 1, 0)]
    check(
        "uncommitted_deliveries",
        expected,
        catalog_rows=PRODUCTS,
        archived_files=archived,
    )


def test_column_profile(check):
    rows = [
        make_raw_row(name=name, image="x")
        for name in (None, "", " ", " a", "a", "a", "😀�😀")
    ]
    null_profiles = [
        ("valid", name, 7, 7, 0, 0, 0, 0, None)
        for name in ("product_id", "brand", "category", "size", "price")
    ]
    populated_profiles = [
        ("valid", "name", 7, 1, 2, 1, 1, 5, 3),
        ("valid", "image", 7, 0, 0, 0, 0, 1, 1),
    ]
    check("column_profile", null_profiles + populated_profiles, catalog_rows=rows)


def test_suspect_images(check):
    reasons = {
        " ": "blank",
        " N/A ": "null_word",
        "https://": "not_url",
        "http://a b": "not_url",
        "a.jpg": "not_url",
    }
    rows = [make_raw_row(image=image) for image in [*reasons, " ", None, " HTTPS://a "]]
    expected = [
        ("shop", "a.csv", None, image, reasons[image]) for image in [*reasons, " "]
    ]
    check("suspect_images", expected, catalog_rows=rows)


def test_rollup_distinguishes_null_category_from_subtotal(check):
    rows = [
        make_raw_row(image="x"),
        make_raw_row(),
        make_raw_row(category="toys"),
        make_raw_row(category="toys"),
    ]
    expected = [
        ("category", "shop", None, 2, 1, 1, 0.5),
        ("category", "shop", "toys", 2, 0, 2, 0.0),
        ("source", "shop", None, 4, 1, 3, 0.25),
        ("total", None, None, 4, 1, 3, 0.25),
    ]
    check("image_coverage_rollup", expected, catalog_rows=rows)


def test_trailing_week_window_uses_calendar_days(check):
    rows = [
        row("a", 1, None, None),
        row("a", 1, None, "x"),
        row("b", 8, None, None),
        row("c", 9, None, "x"),
    ]
    expected = [
        ("shop", date(2024, 1, 1), 2, 1, 0.5, None),
        ("shop", date(2024, 1, 8), 1, 1, 1.0, 0.5),
        ("shop", date(2024, 1, 9), 1, 0, 0.0, 1.0),
    ]
    check("daily_invalid_trend", expected, catalog_rows=rows)


def test_worst_brands_break_ties_by_name(check):
    rows = [
        make_raw_row(brand=brand)
        for brand in (" É", "é", "e", "d", "c", "b", "a", " ", None)
    ]
    rows += [make_raw_row(brand="A", image="x"), make_raw_row(brand="good", image="x")]
    expected = [
        (1, "é", 2, 2),
        (2, "a", 1, 2),
        (3, "b", 1, 1),
        (4, "c", 1, 1),
        (5, "d", 1, 1),
    ]
    check("worst_brands", [("shop", *values) for values in expected], catalog_rows=rows)


LOG = [
    (1, 10 * index, line)
    for index, line in enumerate(
        [
            "before any entry",
            entry(0, "SUCCESS: raw 5 rows"),
            entry(1, "STARTING: shop/a"),
            entry(2, "FAILURE: valid disk full", "ERROR"),
            "\tat a frame",
            "2024-02-30 00:00:00,000 - INFO - no such day",
            entry(3, "SUCCESS: archive"),
            entry(5, "STARTING: shop/b"),
            entry(4, "SUCCESS: archive"),
            entry(6, "STARTING: shop/c"),
        ]
    )
]


def test_log_to_audit(check):
    expected = [
        (1, 10, second(0), "INFO", "SUCCESS: raw 5 rows", None, "raw", 5, 0),
        (1, 20, second(1), "INFO", "STARTING: shop/a", "shop/a", None, None, 0),
        (
            1,
            30,
            second(2),
            "ERROR",
            "FAILURE: valid disk full",
            "shop/a",
            "valid",
            None,
            2,
        ),
        (1, 60, second(3), "INFO", "SUCCESS: archive", "shop/a", "archive", None, 0),
        (1, 70, second(5), "INFO", "STARTING: shop/b", "shop/b", None, None, 0),
        (1, 80, second(4), "INFO", "SUCCESS: archive", "shop/b", "archive", None, 0),
        (1, 90, second(6), "INFO", "STARTING: shop/c", "shop/c", None, None, 0),
    ]
    check("log_to_audit", expected, log_lines=LOG[::-1])


def test_log_run_outcomes_prioritizes_failures_and_orders_by_line_number(check):
    expected = [
        (1, 20, "shop/a", second(1), second(3), "failed", "valid"),
        (1, 70, "shop/b", second(5), second(4), "completed", None),
        (1, 90, "shop/c", second(6), second(6), "unfinished", None),
    ]
    check("log_run_outcomes", expected, log_lines=LOG)


EVENTS = [
    make_event("r1", "guard", 0),
    make_event("r1", "raw", 4, "failed"),
    make_event("r1", "valid", 4, "failed"),
    make_event("r2", "guard", 4),
    make_event("r2", "raw", 6, n_rows=9),
    make_event("r2", "raw", 7, n_rows=10),
    make_event("r2", "raw", 7, n_rows=None),
    make_event("r2", "valid", 5, n_rows=7),
    make_event("r2", "valid", 5, n_rows=7),
    make_event("r2", "invalid", 8, n_rows=2),
    make_event("r2", "archive", 9),
    make_event("r2", "archive", 20),
    make_event("r3", "guard", 21, "skipped"),
    make_event("r3", "guard", 30, file_name="b"),
    make_event("r3", "raw", 40, file_name="b"),
]


def test_retry_history(check):
    expected = [
        ("shop", "a", 3, 1, 1, second(0), second(9), "valid"),
        ("shop", "b", 1, 0, 0, second(30), None, None),
    ]
    check("retry_history", expected, run_events=EVENTS)


def test_audit_count_check_deduplicates_to_latest_count_per_stage(check):
    check("audit_count_check", [("r2", "shop", "a", 10, 7, 2, 1)], run_events=EVENTS)


def test_runs_sharing_a_boundary_timestamp_overlap(check):
    expected = [
        ("shop", "r1", second(0), second(4), 1),
        ("shop", "r2", second(4), second(20), 1),
    ]
    check("overlapping_runs", expected, run_events=EVENTS)


def test_stage_durations_excludes_negative_durations(check):
    expected = [
        ("raw", 2, 2.0, 10.0, 10.0),
        ("invalid", 1, 3.0, 3.0, 3.0),
        ("archive", 1, 1.0, 1.0, 1.0),
    ]
    check(
        "stage_durations", [("shop", *values) for values in expected], run_events=EVENTS
    )


def test_archive_audit_check(check):
    archived = [
        ("shop", "b", day(2), 1),
        ("shop", "never audited", day(2), 1),
        ("other", "a", day(2), 1),
    ]
    expected = [
        ("shop", "a", "not_in_archive", second(9), None),
        ("shop", "b", "not_in_audit", None, day(2)),
    ]
    check("archive_audit_check", expected, run_events=EVENTS, archived_files=archived)


INGRESS_TABLES = {
    "deliveries": [
        (1, "shop", "product_catalog_1.csv", day(2), "image,é"),
        (2, "shop", "product_catalog_2.csv", day(2), "image,é"),
        (3, "shop", "product_catalog_3.csv", day(3), None),
        (4, "shop", "Product_catalog_4.csv", day(4), "﻿É,IMAGE,image\r"),
        (5, "shop", "product_catalog_5.csv", day(5), "é, image"),
        (6, "other", "product_catalog_1.csv", day(1), HEADER.upper()),
    ],
    "delivery_lines": [
        (1, 1, "a"),
        (1, 2, ""),
        (2, 5, "a"),
        (2, 9, ""),
        (3, 1, "in no file"),
    ],
    "archived_files": [
        ("shop", "product_catalog_1.csv", day(1), 12),
        ("shop", "product_catalog_3.csv", day(5), 7),
    ],
}


def test_pending_files(check):
    check(
        "pending_files",
        [INGRESS_TABLES["deliveries"][index][:4] for index in (1, 3, 4, 5)],
        **INGRESS_TABLES,
    )


def test_header_check(check):
    non_image_columns = "product_id,name,brand,category,size,price"
    expected = [
        *[("nonstandard", 2, non_image_columns)] * 2,
        ("empty", 0, None),
        ("ambiguous_image", 3, non_image_columns),
        ("no_image", 2, HEADER),
        ("standard", 7, None),
    ]
    check(
        "header_check",
        [
            (*file[:3], *result)
            for file, result in zip(INGRESS_TABLES["deliveries"], expected)
        ],
        **INGRESS_TABLES,
    )


def test_header_drift_skips_empty_files(check):
    check(
        "header_drift",
        [(4, "shop", 2, None, None), (5, "shop", 4, " image", "image")],
        **INGRESS_TABLES,
    )


def test_duplicate_deliveries_breaks_timestamp_ties_by_lowest_id(check):
    check(
        "duplicate_deliveries",
        [(2, "shop", "product_catalog_2.csv", 1, 2)],
        **INGRESS_TABLES,
    )


def test_blocked_resends(check):
    expected = [
        (1, "shop", "product_catalog_1.csv", 12, 12, day(1), False),
        (3, "shop", "product_catalog_3.csv", 0, 7, day(5), True),
    ]
    check("blocked_resends", expected, **INGRESS_TABLES)


def test_ingress_backlog(check):
    check(
        "ingress_backlog",
        [("shop", 1, 2, 2, 22, day(2)), ("other", 0, 0, 1, 48, day(1))],
        **INGRESS_TABLES,
    )


def test_delivery_gap_requires_at_least_three_missing_days(check):
    archived = [
        ("shop", str(index), day(day_of_month), 1)
        for index, day_of_month in enumerate([1, 1, 4, 8])
    ]
    check(
        "delivery_gaps",
        [("shop", date(2024, 1, 5), date(2024, 1, 7), 3)],
        archived_files=archived,
    )
