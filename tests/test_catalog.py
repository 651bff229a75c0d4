from collections import Counter

from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sources.catalog import list_tables, load_delimited_table, register_views
from eventide.sources.tables import read_table


def test_load_list_and_read_a_delimited_table(spark, tmp_path):
    source = tmp_path / "users.tsv"
    # made-up rows: a NULL token, an empty string and a value with spaces
    source.write_text("1\talice\t30\n2\t\\N\t41\n3\t\t\n4\tbob smith\t25\n")
    table = "loaded_users"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    loaded = load_delimited_table(spark, str(source), "id int, name string, age int", table,
                                  work_dir(spark, "loaded-users"))
    # Spark's CSV reader reads an empty unquoted field as NULL, like the NULL token
    assert sorted(tuple(r) for r in loaded.collect()) == [(1, "alice", 30), (2, None, 41), (3, None, None),
                                                          (4, "bob smith", 25)]
    assert table in {r["tableName"] for r in list_tables(spark).collect()}
    assert spark.table(table).count() == 4
    spark.sql(f"DROP TABLE {table}")


def test_star_join_over_views_equals_method_calls(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    register_views(spark, data_dir, ["visit_actions", "products", "cities"])
    by_sql = spark.sql("""
        SELECT c.area, count(*) AS n
        FROM visit_actions a JOIN products p ON a.click_product_id = p.product_id
                             JOIN cities c ON a.city_id = c.city_id
        GROUP BY c.area""")
    actions = read_table(spark, data_dir, "visit_actions")
    by_calls = (actions.join(read_table(spark, data_dir, "products"),
                             actions["click_product_id"] == F.col("product_id"))
                .join(read_table(spark, data_dir, "cities"), "city_id")
                .groupBy("area").agg(F.count(F.lit(1)).alias("n")))
    assert Counter(tuple(r) for r in by_sql.collect()) == Counter(tuple(r) for r in by_calls.collect())
    assert by_sql.count() > 0
