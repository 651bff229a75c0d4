import pytest
from pyspark.sql import functions as F

from eventide.plans import clicks as plans
from tests.oracle import assert_same_rows

NAMES = [
    "running_user_clicks", "running_user_max", "running_user_max_by", "running_top_user",
    "count_window_clicks", "stream_every_fifth_avg", "stream_changelog_counts",
    "url_view_top2_sliding", "late_data_window_counts", "stream_tumbling_user_counts",
    "stream_top_n_tumbling", "stream_window_uv", "stream_pv_per_uv", "stream_sliding_url_views",
    "stream_tumbling_offset_counts", "stream_session_windows", "stream_event_timer",
    "stream_top_n_global", "stream_running_url_counts", "mean_click_time_per_user",
    "click_flat_map", "split_routes_by_user", "routed_files_by_rule", "latest_url_per_user",
    "time_rollup_clicks", "sliding_count_window_clicks", "user_name_hash", "url_split_lateral",
    "stream_periodic_user_views",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    job = getattr(plans, name)
    sql = getattr(plans, name.upper() + "_SQL")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def java_string_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_user_name_hash_matches_brute_force(spark, data_root):
    rows = plans.user_name_hash(spark, f"{data_root}/odd").collect()
    assert rows
    for r in rows:
        assert r["name_hash"] == java_string_hash(r["user"])


def test_string_hash_edge_cases(spark):
    from eventide.functions.hashing import register_string_hash, string_hash
    words = ["", "Mary", "Alice", "Bob", "Cary", "a😀", "ÉÀ", "x" * 50]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "w string")
    got = {r["w"]: r["h"] for r in df.select("w", string_hash("w").alias("h")).collect()}
    for w in words:
        assert got[w] == java_string_hash(w)
    assert got[None] is None
    assert got["Mary"] == 2390779
    register_string_hash(spark, "name_hash")
    assert spark.sql("SELECT name_hash('Bob') AS h").first()["h"] == 66965


def test_url_split_lateral_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = sorted(tuple(r) for r in plans.url_split_lateral(spark, data_dir).collect())
    want = []
    for r in spark.read.parquet(f"{data_dir}/page_clicks.parquet").collect():
        if r["url"] is None:
            continue
        pieces = r["url"].split("?")
        while pieces and pieces[-1] == "" and len(r["url"]) > 0:
            pieces.pop()
        for i, p in enumerate(pieces):
            want.append((r["click_seq"], r["user"], i, p, len(p)))
    assert got == sorted(want)


def test_running_scan_spreads_hot_key_over_buckets(spark):
    from eventide.operators.running import running_count
    # one hot key holding most rows, split over several buckets
    rows = [(i, "hot" if i % 3 else f"u{i % 7}", 1000 + i) for i in range(500)]
    df = spark.createDataFrame(rows, "click_seq long, user string, ts long")
    got = {r["click_seq"]: r["running_count"]
           for r in running_count(df, "user", bucket_width=16).collect()}
    seen = {}
    for seq, user, _ in rows:
        seen[user] = seen.get(user, 0) + 1
        assert got[seq] == seen[user]


def test_late_rows_are_diverted(spark):
    from eventide.operators.event_windows import late_window_counts
    rows = [(0, "a", 10_000), (1, "a", 95_000), (2, "a", 12_000), (3, "a", 50_000)]
    df = spark.createDataFrame(rows, "click_seq long, url string, ts long")
    counts, diverted = late_window_counts(df, "url", 10_000, 5_000, 60_000)
    assert sorted(r["click_seq"] for r in diverted.collect()) == [2]
    got = {r["window_start"].timestamp(): (r["view_count"], r["late_count"]) for r in counts.collect()}
    assert got == {10.0: (1, 0), 90.0: (1, 0), 50.0: (1, 1)}


def test_sessions_gap_is_inclusive(spark):
    from eventide.operators.event_windows import sessions
    rows = [(0, "u", 0), (1, "u", 10_000), (2, "u", 20_001), (3, "u", 20_001), (4, "v", 5)]
    df = spark.createDataFrame(rows, "click_seq long, user string, ts long")
    got = sorted((r["user"], r["clicks"]) for r in sessions(df, "user", 10_000).collect())
    assert got == [("u", 2), ("u", 2), ("v", 1)]
    assert F is not None


def brute_force_periodic(rows, period):
    by_user = {}
    for seq, user, ts in rows:
        by_user.setdefault(user, []).append(ts)
    out = set()
    for user, times in by_user.items():
        times.sort()
        deadline = None
        for t in times:
            if deadline is None or t > deadline:
                deadline = t + period
                out.add((user, deadline, sum(1 for x in times if x <= deadline)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periodic_views_match_brute_force(spark, data_root, scale):
    import pyarrow.parquet as pq
    data_dir = f"{data_root}/{scale}"
    rows = [(r["click_seq"], r["user"], r["ts"])
            for r in pq.read_table(f"{data_dir}/page_clicks.parquet").to_pylist()]
    got = plans.stream_periodic_user_views(spark, data_dir).collect()
    assert len(got) == len({(r[0], r[1]) for r in got})
    assert {tuple(r) for r in got} == brute_force_periodic(rows, 10_000)


@pytest.mark.parametrize("widths", [(600_000,), (600_000, 86_400_000), (20_000, 60_000, 600_000)])
def test_periodic_views_across_chunks(spark, widths):
    from eventide.operators.periodic import periodic_counts
    times = [0, 5_000, 10_000, 10_001, 19_000, 25_000, 30_002, 599_995, 600_003, 609_000, 610_001, 1_300_000]
    rows = [(i, "u", t) for i, t in enumerate(times)] + [(100, "v", 600_000)]
    df = spark.createDataFrame(rows, "click_seq long, user string, ts long")
    got = {tuple(r) for r in periodic_counts(df, "user", "ts", 10_000, chunks_ms=widths).collect()}
    assert got == brute_force_periodic(rows, 10_000)


def test_only_visits_at_chunk_edges_are_followed_across_chunks(spark, monkeypatch):
    from eventide.operators import periodic
    inside = [100_000, 100_000, 105_000, 110_001, 120_001, 200_000, 200_000, 1_000_000]
    at_edges = [595_000, 603_000, 606_000, 1_190_001, -4_000]
    rows = [(i, user, t) for user in ("u", "v") for i, t in enumerate(inside + at_edges)]
    followed, armed = [], periodic._armed
    monkeypatch.setattr(periodic, "_armed", lambda events, *a: followed.extend(events.collect()) or armed(events, *a))
    df = spark.createDataFrame(rows, "click_seq long, user string, ts long")
    assert {tuple(r) for r in periodic.periodic_counts(df, "user", "ts", 10_000).collect()} == brute_force_periodic(rows, 10_000)
    assert sorted((r["key"], r["at"]) for r in followed) == sorted((user, t) for user in ("u", "v") for t in at_edges)
    assert periodic.periodic_counts(df.limit(0), "user", "ts", 10_000).count() == 0
    # for clicks without a user, a report counts those of its own minute
    unknown = spark.createDataFrame([(1, None, 100_000), (2, None, 101_000), (3, None, 200_000)], df.schema)
    assert {tuple(r) for r in periodic.periodic_counts(unknown, "user", "ts", 10_000).collect()} == {(None, 110_000, 2), (None, 210_000, 1)}


def test_many_small_groups_of_periodic_reports_take_their_steps_together():
    """100,000 users with two clicks each; a step of Python for each of them would take many times as long."""
    import time

    import numpy as np
    import pyarrow as pa

    from eventide.operators.periodic import _across
    users = np.repeat([f"u{i:06}" for i in range(100_000)], 2)
    at = np.tile([1_000, 5_000], 100_000)
    batch = pa.RecordBatch.from_pydict({"key": users, "at": at, "deadline": at + 10_000, "chunk": np.zeros(len(at), np.int64)})
    start = time.process_time()
    links = pa.Table.from_batches(_across(10_000, 600_000)(iter([batch])))
    assert time.process_time() - start < 2
    assert links.num_rows == len(at) and links["deadline"].to_pylist() == (at + 10_000).tolist()
