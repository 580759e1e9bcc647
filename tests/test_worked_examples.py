"""Tests for reports and audits on a small synthetic dataset, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_rows_equal, write_extract
from tierhouse import schemas
from tierhouse.quality import queries as quality
from tierhouse.reports import queries as reports

day = date.fromisoformat

# Ada married in 2024, and CRM and ERP disagree on Ada's gender. Bo has two countries, which duplicates Bo's order
# in the fact table. The tent's cost rose in 2025. The mug is end-dated in the source but has no later version.
SAMPLE_TABLES = {
    schemas.CUSTOMERS: [
        (1, "KN1", "Ada", "Reed", "S", "F", day("2023-01-01")),
        (1, "KN1", "Ada", "Quill", "M", "F", day("2024-06-01")),
        (2, "KN2", "Bo", "Lund", "S", None, day("2024-01-01")),
        (2, "KN2", " Bo", "Lund", "s", None, day("2024-01-01")),
        (3, "KN3", "Cy", "Moss", "M", "M", day("2024-01-01")),
        (None, "KN4", None, None, None, None, None),
    ],
    schemas.ERP_CUSTOMERS: [
        ("NASKN1", day("1990-06-01"), "M"),
        ("KN2", day("2000-01-01"), "F"),
    ],
    schemas.ERP_LOCATIONS: [("KN-1", "DE"), ("KN-2", "US"), ("KN-2", "Chile")],
    schemas.PRODUCTS: [
        (1, "SH-TP-T1", "Tent", 60, "M", day("2020-01-01"), day("2019-01-01")),
        (2, "SH-TP-T1", "Tent", 77, "M", day("2025-01-01"), None),
        (3, "CK-MG-M1", "Mug", 12, "S", day("2020-01-01"), day("2021-01-01")),
    ],
    schemas.CATEGORIES: [
        ("SH_TP", "Shelter", "Tents", "Yes"),
        ("CK_MG", "Kitchen", "Mugs", "No"),
    ],
    schemas.SALES: [
        ("O1", "T1", 1, 20240110, 20240112, 20240120, 200, 2, 100),
        ("O1", "M1", 1, 20240110, 20240114, 20240112, 20, 2, 10),
        ("O2", "T1", 1, 20250115, 20250116, 20250125, None, 3, 110),
        ("O3", "M1", 2, 20240205, 20240206, 20240215, 10, 1, 10),
        ("O4", "t1", 9, 0, 20240230, 20240301, 50, 1, -50),
    ],
}
JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
NEXT_JANUARY = day("2025-01-01")


def test_market_basket_reports_and_duplicate_and_outlier_audits(spark, tmp_path):
    """Of twenty orders, ten have a tent and a mug, and ten only a pan. One line is a duplicate and one a price outlier."""

    def make_line(order_id: int, product: str, price: int = 10) -> tuple:
        return f"O{order_id}", product, 1, 20240110, None, None, price, 1, price

    sales = [
        make_line(order_id, product)
        for order_id in range(10)
        for product in ("T1", "M1")
    ] + [make_line(0, "M1")]
    sales += [make_line(order_id, "P1") for order_id in range(10, 18)] + [
        make_line(18, "P1", 50),
        make_line(19, "P1", 51),
    ]
    data_dir = write_extract(tmp_path, SAMPLE_TABLES | {schemas.SALES: sales})
    assert_rows_equal(
        reports.products_bought_together(spark, data_dir),
        [("M1", "T1", 10, 10, 10, 2.0)],
    )
    expected_itemsets = [
        ("CK_MG", 1, 10, 1.0),
        ("SH_TP", 1, 10, 1.0),
        ("CK_MG,SH_TP", 2, 10, 1.0),
    ]
    assert_rows_equal(
        reports.frequent_category_sets(spark, data_dir), expected_itemsets
    )
    assert_rows_equal(
        quality.audit_repeated_sales_lines(spark, data_dir), [("O0", "M1", 2, 1, 10)]
    )
    assert_rows_equal(
        quality.audit_price_outliers(spark, data_dir),
        [("O19", "P1", day("2024-01-10"), 1, 51, 10)],
    )
