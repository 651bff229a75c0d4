from collections import Counter

from pyspark.sql import functions as F

from eventide.operators import relational as rel


def test_place_by_rule_and_spread(spark):
    df = spark.range(20).withColumnRenamed("id", "k")
    placed = rel.place_by_rule(df, 2, F.col("k") % 2).withColumn("p", F.spark_partition_id())
    assert all(r["p"] == r["k"] % 2 for r in placed.collect())
    assert rel.spread_evenly(df, 4, "k").rdd.getNumPartitions() == 4
    assert rel.gather(df).rdd.getNumPartitions() == 1


def test_sliding_count_windows_match_brute_force(spark):
    rows = [(i, "hot" if i % 4 else "cold", i * 10) for i in range(200)]
    df = spark.createDataFrame(rows, "click_seq long, user string, ts long")
    got = {(r["user"], r["window_end_pos"]): (r["total"], r["last_ts"]) for r in
           rel.sliding_count_windows(df, "user", "click_seq", 10, 2,
                                     {"total": F.sum("ts"), "last_ts": F.max_by("ts", "_pos")},
                                     bucket_width=16).collect()}
    want = {}
    by_user = {}
    for seq, user, ts in rows:
        by_user.setdefault(user, []).append(ts)
    for user, times in by_user.items():
        for end in range(2, len(times) + 1, 2):
            if end >= 10:
                window = times[end - 10:end]
                want[(user, end)] = (sum(window), window[-1])
    assert got == want


def test_sql_over_views_equals_method_calls(spark):
    df = spark.createDataFrame([("Mary", "./home", 1000), ("Bob", "./cart", 2000)], "user string, url string, ts long")
    a = rel.sql_over(spark, {"clicks": df}, "SELECT user, url FROM clicks WHERE user = 'Bob'")
    b = df.where(F.col("user") == "Bob").select("user", "url")
    assert a.collect() == b.collect()


def test_udf_routes(spark):
    from eventide.functions.udfs import map_partitions_with_setup, register_split, register_truncated_mean
    # made-up user records for the aggregate
    users = spark.createDataFrame([("zhangsan", 20), ("lisi", 30), ("wangwu", 14)], "username string, age long")
    users.createOrReplaceTempView("users_test")
    register_truncated_mean(spark, "age_avg")
    assert spark.sql("SELECT age_avg(age) AS a FROM users_test").first()["a"] == 21
    register_split(spark, "split_pieces")
    got = spark.sql("SELECT word, len FROM split_pieces('./prod?id=1')").collect()
    assert [(r["word"], r["len"]) for r in got] == [("./prod", 6), ("id=1", 4)]
    mapped = map_partitions_with_setup(spark.range(10), "id long, task int",
                                       lambda task: task, lambda res, b: b.assign(task=res))
    assert Counter(r["id"] for r in mapped.collect()) == Counter(range(10))


def test_top_k_per_group_and_aggregate_by_key_match_brute_force(spark):
    # one hot group, ties on the ordering value, a NULL group and a NULL value
    rows = [("hot", i % 7, i) for i in range(60)] + [("cold", 3, 100), ("cold", 3, 101), ("cold", 1, 102),
                                                     (None, 5, 103), ("cold", None, 104)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    numbered = {(r["g"], r["id"]): r["rank"] for r in rel.top_k_per_group(df, ["g"], order, 3).collect()}
    tied = {(r["g"], r["id"]): r["rank"] for r in rel.top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last()], 2,
                                                                      ties=True).collect()}
    by_group = {}
    for g, v, i in rows:
        by_group.setdefault(g, []).append((v, i))
    want_numbered, want_tied = {}, {}
    for g, items in by_group.items():
        ranked = sorted(items, key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
        for n, (v, i) in enumerate(ranked[:3], start=1):
            want_numbered[(g, i)] = n
        for v, i in items:
            rank = 1 + sum(1 for w, _ in items if w is not None and (v is None or w > v))
            if rank <= 2:
                want_tied[(g, i)] = rank
    assert numbered == want_numbered
    assert tied == want_tied
    totals = {r["g"]: (r["n"], r["s"]) for r in
              rel.aggregate_by_key(df, ["g"], {"n": F.count(F.lit(1)), "s": F.sum("v")}).collect()}
    assert totals == {g: (len(items), sum(v for v, _ in items if v is not None) if any(v is not None for v, _ in items)
                          else None) for g, items in by_group.items()}


def test_scan_text_keeps_every_line(spark, tmp_path):
    from eventide.sources.files import scan_text
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_text("first line\n\nthird  line with  spaces\n")
    (folder / "b.txt").write_text("only line without newline")
    got = Counter(r["value"] for r in scan_text(spark, str(folder)).collect())
    assert got == Counter(["first line", "", "third  line with  spaces", "only line without newline"])


def test_as_of_lookup_with_a_far_off_version_time(spark):
    from eventide.operators.joins import as_of_lookup
    # one version is timed in microseconds instead of milliseconds
    versions = spark.createDataFrame([(1_000, "a"), (5_000, "b"), (1_772_668_800_000_000, "c")], "t long, rule string")
    events = spark.createDataFrame([(1, 500), (2, 1_000), (3, 9_000)], "id long, ts long")
    found = as_of_lookup(events, "ts", versions, "t", [], ["rule"])
    assert {r["id"]: r["in_force"] and r["in_force"]["rule"] for r in found.collect()} == {1: None, 2: "a", 3: "b"}
