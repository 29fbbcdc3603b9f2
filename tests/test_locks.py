"""Test that each session's blockers are counted without materializing waiter-holder pairs."""

import random

import pytest

from loadledger.analysis import locks
from tests.support import make_df, values


@pytest.mark.parametrize("few_holders", [0, 4])
def test_direct_blockers_match_brute_force(spark, monkeypatch, few_holders):
    monkeypatch.setattr(locks, "FEW_HOLDERS", few_holders)
    rng = random.Random(1)
    lock_requests = [
        (rng.randrange(90), int(rng.expovariate(0.15)), rng.random() < 0.5)
        for _ in range(400)
    ]
    blocking_pairs = {
        (waiter, holder)
        for waiter, requested_table, waiter_granted in lock_requests
        for holder, held_table, holder_granted in lock_requests
        if holder_granted
        and not waiter_granted
        and requested_table == held_table
        and waiter != holder
    }
    rows = [
        {"kind": "lock", "pid": pid, "relation_id": table, "is_granted": granted}
        for pid, table, granted in lock_requests
    ]
    chains_df = locks.find_wait_chains(make_df(spark, "live_state", rows), own_pid=None)
    expected = {
        waiter: sum(pair[0] == waiter for pair in blocking_pairs)
        for waiter, _ in blocking_pairs
    }
    assert dict(values(chains_df.select("pid", "direct_blockers"))) == expected


def test_wait_chains_scale_to_240_000_locks_with_two_hot_tables(spark):
    """Each waiter also waits on a unique table locked by a hot-table holder. A pairwise join would yield 1.6 billion rows."""
    num_waiters = 40_000
    lock_requests = [
        ("id", -1, True),
        (f"id + {num_waiters // 2}", -2, True),
        (f"id + {num_waiters // 2}", "id", True),
        *((f"id + {2 * num_waiters}", table, False) for table in (-1, -2, "id")),
    ]
    stack_args = ", ".join(
        f"{pid}, bigint({table}), {granted}" for pid, table, granted in lock_requests
    )
    locks_df = spark.range(num_waiters).selectExpr(
        "'lock' AS kind", f"stack(6, {stack_args}) AS (pid, relation_id, is_granted)"
    )
    chains_df = locks.find_wait_chains(locks_df, own_pid=None)
    assert values(chains_df.groupBy("direct_blockers", "root_pid", "hops").count()) == [
        (60_000, 0, 1, num_waiters)
    ]
