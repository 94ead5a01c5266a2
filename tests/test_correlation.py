"""Test that blockwise correlation matches a full pairwise comparison."""

import random

import pytest

from candlemill.operators.components import find_connected_components
from candlemill.operators.correlation import (
    find_correlated_peers,
    find_correlated_groups,
)
from candlemill.plans.common import read_daily_returns
from candlemill.plans.market import COMOVING_GROUPS_SQL, CORRELATED_PEERS_SQL
from candlemill.schemas import LONG, build_schema
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import make_df


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr("candlemill.operators.correlation._SYMBOLS_PER_TILE", 5)


def test_peers_are_independent_of_block_size(spark, sample_dir):
    peers_df = find_correlated_peers(
        read_daily_returns(spark, sample_dir), block_size=16
    )
    assert_matches_sql(peers_df, sample_dir, CORRELATED_PEERS_SQL)


def test_groups_are_independent_of_block_size(spark, sample_dir):
    groups_df = find_correlated_groups(
        read_daily_returns(spark, sample_dir), block_size=16
    )
    assert_matches_sql(groups_df, sample_dir, COMOVING_GROUPS_SQL)


def test_handles_empty_blocks_and_blocks_of_identical_series(spark, awkward_dir):
    returns_df = read_daily_returns(spark, awkward_dir)
    assert_matches_sql(
        find_correlated_peers(returns_df, block_size=2),
        awkward_dir,
        CORRELATED_PEERS_SQL,
    )
    assert_matches_sql(
        find_correlated_groups(returns_df, block_size=2),
        awkward_dir,
        COMOVING_GROUPS_SQL,
    )


@pytest.mark.parametrize("links_per_task", [20, 1_000])
def test_finds_connected_components_in_chain_and_star_graphs(spark, links_per_task):
    chain_nodes = random.Random(5).sample(range(40), 40)
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *star_edges, (500, 500)]
    components_df = find_connected_components(
        make_df(spark, build_schema(one=LONG, other=LONG), edges), links_per_task
    )
    assert_rows(
        components_df,
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in range(101, 200)],
    )
