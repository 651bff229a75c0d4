"""What visitors do over time: funnels, returning users, searches that led to a click, daily traffic, page paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.clickstream import category_actions
from eventide.operators.event_windows import chunked_sessions, numbered_sessions
from eventide.operators.scan import Running, prefix_aggregate, previous_rows
from eventide.session import materialize
from eventide.sources.actions import ACTION_TIME_FORMAT, is_click, null_text
from eventide.sources.clicks import page_of

HOUR_TEXT = 13   # characters of an action time up to its hour
TEN_MINUTES_TEXT = 15   # and up to the first digit of its minute


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Sessions that clicked each category, then ordered it, then paid for it.

    An order counts from the session's first click on the category on, and a payment
    from the first such order on.  So a session paid if one of its orders lies
    between its first click and its last payment.
    """
    steps = materialize(category_actions(actions, "session_id", "action_time").distinct())
    key = ["session_id", "category_id"]
    clicked = (steps.where("kind != 'order'").groupBy(*key)
               .agg(F.min(F.when(F.col("kind") == "click", F.col("action_time"))).alias("first_click"),
                    F.max(F.when(F.col("kind") == "pay", F.col("action_time"))).alias("last_pay"))
               .where("first_click is not null"))
    ordered = (steps.where("kind = 'order'").join(clicked, key).where("action_time >= first_click").groupBy(*key)
               .agg(F.max(F.coalesce(F.col("action_time") <= F.col("last_pay"), F.lit(False))).alias("paid")))
    return (clicked.join(ordered, key, "left").groupBy("category_id")
            .agg(F.count("*").alias("click_sessions"), F.count("paid").alias("order_sessions"), F.count_if("paid").alias("pay_sessions"))
            .withColumn("purchase_rate", F.col("pay_sessions") / F.col("click_sessions")))


def retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on each day, how many were active again each number of days later.

    Rows whose ``date`` is no calendar day are skipped.
    """
    day = F.when(F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("date").try_cast("date"))
    active = actions.select("user_id", day.alias("day")).where("day is not null").distinct()
    # after distinct() a user has one row per day, so these windows stay small
    cohorts = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = (cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset"))
              .agg(F.count("*").alias("retained_users")))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("retained_users"))).over(Window.partitionBy("cohort_day"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_day", "day_offset", "cohort_size", "retained_users",
                    (F.col("retained_users") / F.col("cohort_size")).alias("rate")))


def search_click_through(actions: DataFrame) -> DataFrame:
    """Searches per term, and those followed by a click before the session's next search.

    Terms ignore case and surplus white space.  Each click belongs to the session's latest
    search up to its time; all searches of that moment count as clicked.
    """
    term = F.trim(F.regexp_replace(F.lower(null_text(F.col("search_keyword"))), "[ \t\r\n]+", " "))
    searches = materialize(actions.select("session_id", "action_time", term.alias("term")).where("term != ''").distinct())
    # at equal times the search comes first
    moments = (searches.select("session_id", "action_time", F.lit(False).alias("click"))
               .unionByName(actions.where(is_click()).select("session_id", "action_time", F.lit(True).alias("click"))).distinct())
    latest = Running("searched", "max", F.when(~F.col("click"), F.col("action_time")))
    led = prefix_aggregate(moments, ["action_time", "click"], F.substring("action_time", 1, HOUR_TEXT), [latest], keys=["session_id"])
    clicked = (led.where("click and searched is not null")
               .select("session_id", F.col("searched").alias("action_time"), F.lit(True).alias("clicked")).distinct())
    return (searches.join(clicked, ["session_id", "action_time"], "left").groupBy("term")
            .agg(F.count("*").alias("searches"), F.count("clicked").alias("clicked_searches"))
            .withColumn("click_rate", F.col("clicked_searches") / F.col("searches")))


def daily_traffic(actions: DataFrame) -> DataFrame:
    """Actions, users, sessions, bounce rate and mean session length per log day.

    Exact repeats of a row count once.  A session seen on two log days is one on each.
    Times that are no real time count as actions but not towards a session's length.
    """
    real = F.try_to_timestamp(F.concat("action_time", F.lit("+00:00")), F.lit(ACTION_TIME_FORMAT + "XXX"))
    second = F.when(F.col("action_time").rlike("^[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}$"), F.unix_seconds(real))
    # Repeats have the same session and time.  Dealt out by these, most of a session's rows meet where repeats are
    # dropped, so little is left to bring together after that; a very long session is still spread over many tasks.
    rows = (actions.withColumn("span", F.substring("action_time", 1, TEN_MINUTES_TEXT))
            .repartition("session_id", "user_id", "span").distinct())
    sessions = (rows.withColumn("second", second).groupBy("date", "session_id")
                .agg(F.count("*").alias("actions"), (F.max("second") - F.min("second")).alias("seconds")))
    visits = (sessions.groupBy("date")
              .agg(F.sum("actions").alias("actions"), F.count("*").alias("sessions"),
                   F.count_if(F.col("actions") == 1).alias("bounces"), F.avg("seconds").alias("mean_seconds")))
    users = actions.groupBy("date").agg(F.count_distinct("user_id").alias("users"))
    return (visits.join(users, "date")
            .select(F.col("date").alias("day"), "actions", "users", "sessions",
                    (F.col("bounces") / F.col("sessions")).alias("bounce_rate"), "mean_seconds"))


def _step_counts(steps: DataFrame, session: list[str]) -> DataFrame:
    """Sessions that took each step from a ``page`` to a ``next_page``; ``visited`` counts a session at one step of each page only."""
    steps_of_page = Window.partitionBy(*session, "page").orderBy("next_page")
    number = F.row_number().over(steps_of_page)
    # of equal steps, only the first has a rank that is its number
    return (steps.select("page", "next_page", (number == F.rank().over(steps_of_page)).alias("_new"), (number == 1).alias("_one"))
            .groupBy("page", "next_page").agg(F.count_if("_new").alias("sessions"), F.count_if("_one").alias("visited")))


def page_paths(clicks: DataFrame, gap_ms: int = 10_000) -> DataFrame:
    """For each page and the page visited next in the session (NULL: none), the sessions that took that step.

    A session ends where a user makes no click for more than ``gap_ms``.  ``rate`` is the
    share of the sessions that visited the page.  Clicks without a URL are left out.
    """
    visits = clicks.select("user", "ts", "click_seq", page_of(F.col("url")).alias("page")).where("page is not null")
    chunked = chunked_sessions(visits, "user", gap_ms)
    # the clicks of a session inside a time chunk are together already, so its steps are found and counted there
    in_order = Window.partitionBy("user", "_chunk").orderBy("ts", "click_seq")
    following = F.when(F.lead("_start").over(in_order) == F.col("_start"), F.lead("page").over(in_order))
    inside = _step_counts(chunked.where("_inside").withColumn("next_page", following), ["user", "_chunk", "_start"])

    # elsewhere a click meets its successor by number, so one user's clicks are spread over many tasks
    crossing = materialize(chunked.where("not _inside").select(*visits.columns))
    numbered = materialize(numbered_sessions(crossing, "user", gap_ms).select("user", "_session", "_pos", "page"))
    steps = (previous_rows(numbered, ["user", "_session"], "_pos", ["page"], back=-1, prefix="next_")
             .select("user", "_session", "page", "next_page").distinct())
    across = _step_counts(steps, ["user", "_session"])

    hops = materialize(inside.unionByName(across).groupBy("page", "next_page")
                       .agg(F.sum("sessions").alias("hop_sessions"), F.sum("visited").alias("visited")))
    seen = hops.groupBy("page").agg(F.sum("visited").alias("page_sessions"))
    return (hops.join(seen, "page")
            .select("page", "next_page", "hop_sessions", "page_sessions", (F.col("hop_sessions") / F.col("page_sessions")).alias("rate")))
