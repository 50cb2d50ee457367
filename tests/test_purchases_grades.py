"""Purchase and grade reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from civicflow.plans import grades as g
from civicflow.plans import purchases as p
from tests.oracle import assert_same

CASES = [
    (p.month_buyers_with_total, p.MONTH_BUYERS_WITH_TOTAL_SQL),
    (p.purchase_month_totals, p.PURCHASE_MONTH_TOTALS_SQL),
    (p.purchase_running_total_range, p.PURCHASE_RUNNING_TOTAL_RANGE_SQL),
    (p.purchase_running_total_rows, p.PURCHASE_RUNNING_TOTAL_ROWS_SQL),
    (p.purchase_sliding_window, p.PURCHASE_SLIDING_WINDOW_SQL),
    (p.purchase_previous_dates, p.PURCHASE_PREVIOUS_DATES_SQL),
    (p.purchase_next_date, p.PURCHASE_NEXT_DATE_SQL),
    (p.earliest_fifth_purchases, p.EARLIEST_FIFTH_PURCHASES_SQL),
    (p.cost_by_buyer, p.COST_BY_BUYER_SQL),
    (p.distinct_buyers, p.DISTINCT_BUYERS_SQL),
    (p.bucket_max_sum_seeded, p.BUCKET_MAX_SUM_SEEDED_SQL),
    (p.bucket_max_sum, p.BUCKET_MAX_SUM_SQL),
    (g.exam_grade_pivot, g.EXAM_GRADE_PIVOT_SQL),
    (g.grade_value_lists, g.GRADE_VALUE_LISTS_SQL),
    (g.subjects_per_student, g.SUBJECTS_PER_STUDENT_SQL),
    (g.grade_average, g.GRADE_AVERAGE_SQL),
    (g.grade_integer_average, g.GRADE_INTEGER_AVERAGE_SQL),
    (g.table_append, g.TABLE_APPEND_SQL),
]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)
