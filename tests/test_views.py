"""Test the reporting views against hand-written expected rows, using synthetic employee data."""

from decimal import Decimal

import pytest

from shiftproof.jobs.views import queries as views
from tests.support import assert_rows_equal, table

EMPLOYEES_SCHEMA = """
    employee_id long, first_name string, last_name string, department_id long, salary decimal(8,2)
"""


@pytest.fixture
def folder(spark, tmp_path):
    rows = [
        (1, "Ann", "Ash", 7, Decimal("1200.50")),
        (2, None, "Birch", 7, Decimal("1200.50")),
        (3, "Cy", "Cedar", 7, Decimal(599)),
        (4, "Di", "Dale", 8, None),
        (5, "Ed", "Elm", None, Decimal(5000)),
    ]
    table(spark, EMPLOYEES_SCHEMA, rows).write.parquet(
        str(tmp_path / "src_employees.parquet")
    )
    return str(tmp_path)


def test_summary_includes_department_with_only_null_salaries(spark, folder):
    summary_df = views.department_salary_summary(spark, folder)
    expected = [
        (7, 1000.0, "Dept 7 has 3 employee(s), total salary 3000.00"),
        (8, None, "Dept 8 has 1 employee(s), total salary 0.00"),
        (None, 5000.0, None),
    ]
    assert_rows_equal(
        summary_df.select("department_id", "avg_salary", "summary_line"), expected
    )


def test_tied_salaries_share_a_rank_and_leave_a_gap(spark, folder):
    ranks_df = views.employee_department_ranks(spark, folder)
    expected = [
        ("Ann Ash", "1,200.50", 1),
        ("UNKNOWN Birch", "1,200.50", 1),
        ("Cy Cedar", "599.00", 3),
        ("Di Dale", None, 1),
    ]
    assert_rows_equal(
        ranks_df.select("full_name", "salary_label", "dept_salary_rank"), expected
    )
    top_df = views.top_earners(spark, folder).select(
        "place", "employee_id", "dept_salary_rank"
    )
    assert_rows_equal(top_df, [(1, 5, 1), (2, 1, 1), (3, 2, 1), (4, 3, 3)])
