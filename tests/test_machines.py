import random

import pytest

from eventide.operators import machines, patterns
from eventide.plans import events
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_lifecycle(spark, data_root, scale):
    assert_same_rows(events.order_lifecycle_audit(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", events.ORDER_LIFECYCLE_AUDIT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_login_machine(spark, data_root, scale):
    assert_same_rows(events.login_fail_state_machine(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", events.LOGIN_FAIL_STATE_MACHINE_SQL)


def plain_audit(rows, transitions, start):
    """One pass over each order's distinct events, taken in order."""
    found = {}
    for order, ts, kind, user in sorted(set(rows)):
        state, n, bad, first = found.get(order, (start, 0, 0, (None, None)))
        after = transitions.get((state, kind), transitions.get((state, None)))
        if after is None:
            bad, first = bad + 1, first if bad else (kind, ts)
        found[order] = after or state, n + 1, bad, first
    return {order: (state, n, bad, *first) for order, (state, n, bad, first) in found.items()}


TABLES = [patterns.ORDER_TRANSITIONS, {("NEW", "create"): "A", ("A", "pay"): "B", ("B", "modify"): "A", ("B", None): "B"}, {}]


@pytest.mark.parametrize("transitions", TABLES)
def test_any_table_and_hot_keys(spark, transitions):
    """Made-up orders, one with most events; the table alone decides the result."""
    pick = random.Random(4)
    rows = [(pick.choice(["hot"] * 9 + ["x", "y", "z"]), pick.randrange(10 ** 6), pick.choice(["create", "pay", "modify", "lost"]), "u") for _ in range(5000)]
    orders = spark.createDataFrame(rows + rows[:50], "order_id string, ts long, event_type string, user_id string")
    got = {r[0]: tuple(r[1:]) for r in patterns.order_audit(orders, machines.transition_table(spark, transitions)).collect()}
    assert got == plain_audit(rows, transitions, "NEW")
