import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.operators import baskets, behaviour
from eventide.plans import behaviour as plans
from tests.oracle import assert_same_rows

NAMES = ["products_bought_together", "category_purchase_funnel", "user_retention", "search_click_through",
         "daily_traffic_report", "sessions_per_page_path"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(plans, name)(spark, data_dir), data_dir, getattr(plans, name.upper() + "_SQL"))


def companions_one_by_one(lines, top):
    held = defaultdict(set)
    for basket, item in lines:
        held[basket].add(item)
    size, shared = Counter(), defaultdict(Counter)
    for items in held.values():
        for item in items:
            size[item] += 1
            shared[item].update(items - {item})
    return {(item, other, n, n / size[item], rank)
            for item, found in shared.items()
            for rank, (other, n) in enumerate(sorted(found.items(), key=lambda f: (-f[1], f[0]))[:top], 1)}


@pytest.mark.parametrize("block", [3, 256])
def test_companions_equal_counting_one_by_one(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK", block)
    rng = random.Random(5)
    lines = [(f"b{rng.randrange(25)}", rng.randrange(30)) for _ in range(220)]
    # one basket holds everything and many items of its own; another holds a single item
    lines += [("huge", item) for item in range(400)] + [("alone", 1000)] + lines[:20]
    got = {tuple(r) for r in baskets.companions(spark.createDataFrame(lines, "basket string, item long"), top=5).collect()}
    assert got == companions_one_by_one(lines, 5)


ACTIONS = "session_id string, action_time string, search_keyword string, click_category_id long, order_category_ids string, pay_category_ids string"


def test_funnel_counts_steps_in_order_only(spark):
    def click(session, time):
        return session, time, None, 1, None, None

    def order(session, time):
        return session, time, None, -1, "1, 1,x", None

    def pay(session, time):
        return session, time, None, -1, "null", "1"
    rows = [click("all", "10"), order("all", "10"), pay("all", "10"), pay("all", "10"),
            order("early order", "09"), click("early order", "10"), pay("early order", "11"),
            click("early pay", "10"), pay("early pay", "11"), order("early pay", "12"),
            order("no click", "10"), pay("no click", "11"),
            click("second order", "10"), order("second order", "09"), order("second order", "11"), pay("second order", "12")]
    assert [tuple(r) for r in behaviour.purchase_funnel(spark.createDataFrame(rows, ACTIONS)).collect()] == [(1, 4, 3, 2, 0.5)]


def test_a_click_belongs_to_the_latest_search(spark):
    # made-up searches; the click at 12 follows both searches of that moment
    rows = [("s", "10", "Red  Shoes", -1, None, None), ("s", "12", " red\tshoes ", -1, None, None), ("s", "12", "hat", None, None, None),
            ("s", "12", None, 7, None, None), ("s", "14", "hat", -1, None, None), ("t", "15", "null", 7, None, None), ("t", "16", "  ", 7, None, None)]
    got = {tuple(r) for r in behaviour.search_click_through(spark.createDataFrame(rows, ACTIONS)).collect()}
    assert got == {("red shoes", 2, 1, 0.5), ("hat", 2, 1, 0.5)}


def test_daily_traffic_drops_repeats_among_the_actions_of_a_session(spark):
    # made-up actions: repeated rows, rows without a session or user, and a time that is none
    rows = [("d1", 1, "a", 5, "2026-03-02 10:00:00")] * 2 + [("d1", 1, "a", None, "2026-03-02 10:25:00")] \
        + [("d1", None, None, 5, None)] * 2 + [("d2", 1, "a", 5, "soon")]
    report = behaviour.daily_traffic(spark.createDataFrame(rows, "date string, user_id long, session_id string, page_id long, action_time string"))
    assert sorted(tuple(r) for r in report.collect()) == [("d1", 3, 1, 2, 0.5, 1500.0), ("d2", 1, 1, 1, 1.0, None)]
    dealt_by = re.findall(r"hashpartitioning\((.*?)\)", report._jdf.queryExecution().executedPlan().toString())
    assert dealt_by and not any("page_id" in keys for keys in dealt_by)


def page_paths_one_by_one(clicks, gap):
    sessions, last = [], {}
    for _, user, url, ts in sorted(clicks, key=lambda c: (c[3], c[0])):
        if user not in last or ts - last[user][0] > gap:
            sessions.append([])
            last[user] = ts, sessions[-1]
        last[user][1].append(url)
        last[user] = ts, last[user][1]
    hops = Counter(hop for pages in sessions for hop in set(zip(pages, [*pages[1:], None])))
    seen = Counter(page for pages in sessions for page in set(pages))
    return {(page, following, n, seen[page], n / seen[page]) for (page, following), n in hops.items()}


def test_only_sessions_at_chunk_edges_are_numbered_across_chunks(spark, monkeypatch):
    inside = [100_000, 100_000, 110_000, 120_001, 300_000, 305_000, 310_000, 580_000]
    at_edges = [595_000, 603_000, 606_000, 1_190_001, 1_800_009, -4_000]
    clicks = [(i, user, rng.choice("/a /b /c".split()), t) for rng in [random.Random(2)]
              for user in ("u", "v", "w") for i, t in enumerate(inside + at_edges)]
    numbered = []
    scan = behaviour.numbered_sessions
    monkeypatch.setattr(behaviour, "numbered_sessions", lambda rows, *a: numbered.extend(rows.collect()) or scan(rows, *a))
    schema = "click_seq long, user string, url string, ts long"
    assert {tuple(r) for r in behaviour.page_paths(spark.createDataFrame(clicks, schema)).collect()} == page_paths_one_by_one(clicks, 10_000)
    assert sorted((r["user"], r["ts"]) for r in numbered) == sorted((user, t) for user in "uvw" for t in at_edges)
    # clicks without a user have no successor
    unknown = [(1, None, "/a", 100_000), (2, None, "/b", 101_000)]
    assert {tuple(r) for r in behaviour.page_paths(spark.createDataFrame(unknown, schema)).collect()} == {("/a", None, 1, 1, 1.0), ("/b", None, 1, 1, 1.0)}


def test_reports_of_empty_tables_are_empty(spark, data_root, tmp_path):
    for table in ("visit_actions", "page_clicks"):
        spark.read.parquet(f"{data_root}/odd/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for name in NAMES:
        assert getattr(plans, name)(spark, str(tmp_path)).count() == 0
