"""Tests that duplicate payment detection uses one shuffle and splits skewed groups across tasks."""

import re
from datetime import datetime

import pytest

from tallystar.quality.queries import duplicate_payments
from tallystar.specs import load_spec_sql
from tests.compare import assert_matches_sql, assert_same_rows, physical_plan
from tests.datasets import rows

COLUMNS = "payment_id customer_id rental_id amount payment_date"
NOON = datetime(2024, 1, 1, 12)

# Synthetic payments with duplicate and null IDs, plus pairs with a null in one grouping column.
EDGE_CASE_PAYMENTS = [
    *((payment_id, 1, 1, "2", NOON) for payment_id in (3, None, 2, 3, None)),
    *[(None, 2, 1, "2", NOON), (4, 3, 1, "-2", NOON)] * 2,
    *[(5, None, 1, "2", NOON), (6, 1, None, "2", NOON)] * 2,
    *[(7, 1, 1, None, NOON), (8, 1, 1, "2", None)] * 2,
    (9, 1, 2, "2", NOON),
]
EXPECTED_DUPLICATE_GROUPS = [
    (2, 1, 1, 2, NOON, 5, 2, 8),
    (None, 2, 1, 2, NOON, 2, 0, 2),
    (4, 3, 1, -2, NOON, 2, 1, -2),
]


def test_payments_are_shuffled_and_sorted_once(spark, sample_dir):
    result = duplicate_payments(spark, sample_dir)
    operators = re.findall(
        r"^\(\d+\) (\w*Exchange|Sort|\w+Aggregate)", physical_plan(result), re.M
    )
    assert operators == ["Exchange", "Sort"]
    assert_matches_sql(result, sample_dir, load_spec_sql("duplicate_payments"))


@pytest.mark.parametrize(
    ("paid", "expected"), [(EDGE_CASE_PAYMENTS, EXPECTED_DUPLICATE_GROUPS), ([], [])]
)
def test_nulls_do_not_count_as_ids_or_match_as_keys(spark, source_dir, paid, expected):
    data_dir = source_dir({"film_payment": rows(COLUMNS, *paid)})
    assert_same_rows(duplicate_payments(spark, data_dir).collect(), expected)


def test_skewed_group_is_partitioned_by_payment_id_and_counted_once(spark, source_dir):
    skewed_payments = [
        (payment_id, 7, 7, "1", NOON) for payment_id in [None, *range(100, 1099)]
    ] * 2
    data_dir = source_dir(
        {"film_payment": rows(COLUMNS, *skewed_payments, *EDGE_CASE_PAYMENTS)}
    )
    result = duplicate_payments(spark, data_dir)
    assert re.search(r"hashpartitioning\([^)]*payment_id", physical_plan(result))
    assert_same_rows(
        result.collect(),
        [*EXPECTED_DUPLICATE_GROUPS, (100, 7, 7, 1, NOON, 2000, 999, 1999)],
    )
