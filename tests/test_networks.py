"""Tests for transfer matching and for graph algorithms on worst-case inputs (long chains, hubs)."""

from itertools import pairwise
from random import Random

import pytest

from ledgersift.operators import legs
from ledgersift.operators.components import connected_components
from ledgersift.plans import sql_parts as sql
from tests.support import after, run_duckdb_query, make_txn, values


def make_transfer(txn_id, customer_id, counterparty_id, hours, **overrides):
    event_time = after(hours=hours)
    return make_txn(
        txn_id,
        at=event_time,
        customer_id=customer_id,
        counterparty_id=counterparty_id,
        **overrides
    )


def test_connected_components_finds_long_chain_hub_and_pair(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-1, -2),
        (-2, -1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    nodes_by_component = {}
    for node, component in values(components_df, "node", "component"):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-2, -1],
        list(range(300)),
        list(range(1000, 1200)),
    ]


def test_transfer_legs_match_one_to_one_within_same_day(table_of):
    credit = {"transaction_direction": "Credit"}
    rows = [make_transfer(k, 10, 11, hours=0) for k in (1, 2, 3)]
    rows += [
        make_transfer(4, 11, 10, hours=1, **credit),
        make_transfer(5, 11, 10, hours=24, **credit),
    ]
    assert values(legs.reconcile(table_of(rows))) == [(2024, 1, 1, 2, 1, 100, 200, 100)]
