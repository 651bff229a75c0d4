import pytest

from eventide.plans import metrics as plans
from tests.oracle import assert_same_rows

NAMES = ["series_select", "series_instant", "series_range", "series_irate", "series_arithmetic",
         "series_compare", "series_set_ops", "series_aggregate", "series_count_values",
         "series_top_bottom_k", "series_quantile", "host_outages"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(plans, name)(spark, data_dir), data_dir, getattr(plans, name.upper() + "_SQL"))


def test_selector_matching_everything_is_rejected(spark, data_root):
    from eventide.operators.timeseries import Matcher, clean_samples, select_series
    from eventide.sources.tables import read_table
    samples = clean_samples(read_table(spark, f"{data_root}/sf0.001", "metric_samples"))
    with pytest.raises(ValueError):
        select_series(samples, None, [Matcher("env", "=~", ".*")])
    assert select_series(samples, None, [Matcher("env", "=", "prod")]).count() >= 0


def test_outages_are_runs_of_failed_checks(spark):
    from pyspark.sql import functions as F

    from eventide.operators.timeseries import outages
    day = 86_400_000
    # seconds and state of made-up checks; "long" stays down over midnight, "tied" has two states at one moment
    checks = {"fine": [(0, 1.0)], "gone": [(0, 1.0), (5, 0.0), (9, 0.0)], "long": [(1, 0.0), (day, 0.0), (day + 1500, 1.0), (day + 2000, 1.0)],
              "tied": [(0, 0.0), (0, 1.0), (7, 0.0), (8, 2.0)]}
    rows = [(name, t, v) for name, found in checks.items() for t, v in reversed(found)]
    samples = spark.createDataFrame(rows, "series string, ms long, value double").withColumn("ts", F.timestamp_millis("ms"))
    got = outages(samples).select("series", F.unix_millis("down_from"), F.unix_millis("up_again"), "seconds", "failed_checks").collect()
    assert {tuple(r) for r in got} == {("gone", 5, None, None, 2), ("long", 1, day + 1500, (day + 1499) / 1000, 2),
                                       ("tied", 0, 0, 0.0, 1), ("tied", 7, 8, 0.001, 1)}
