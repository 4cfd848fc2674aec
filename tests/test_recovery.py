"""Tests that jobs return the same results when executor shuffle files are lost mid-run."""

from __future__ import annotations

from roadbeat.plans import commutes, network
from tests.brute_force import ReferenceNetwork
from tests.comparison import assert_matches_sql, assert_same_rows


def test_cell_ids_and_star_contraction_recover_from_shuffle_loss(
    spark, odd_dir, losing_executors
):
    assert_same_rows(
        network.jam_life_cycles(spark, odd_dir),
        ReferenceNetwork(odd_dir).jam_life_cycles(),
    )


def test_iterative_lookups_recover_from_shuffle_loss(spark, odd_dir, losing_executors):
    assert_matches_sql(
        commutes.arrival_times(spark, odd_dir), odd_dir, commutes.ARRIVAL_TIMES_SQL
    )
