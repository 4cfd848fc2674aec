"""Tests that operators with shuffles return the same results when shuffle files are lost mid-run."""

from __future__ import annotations

import pytest

from roadbeat.llm import plans
from tests.comparison import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    "plan", [plans.linked_documents, plans.stored_tokens, plans.mixed_sources]
)
def test_result_is_unchanged_after_executor_loss(spark, small_dir, request, plan):
    expected = collect_tuples(plan(spark, small_dir))
    request.getfixturevalue("losing_executors")
    assert_same_rows(plan(spark, small_dir), expected)
