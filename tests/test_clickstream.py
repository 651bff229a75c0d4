import pytest

from eventide.plans import clickstream as plans
from tests.oracle import assert_same_rows

CASES = [
    (plans.hot_category_top10, plans.HOT_CATEGORY_TOP10_SQL),
    (plans.hot_category_top_sessions, plans.HOT_CATEGORY_TOP_SESSIONS_SQL),
    (plans.page_conversion_rates, plans.PAGE_CONVERSION_RATES_SQL),
    (plans.area_top_products, plans.AREA_TOP_PRODUCTS_SQL),
    (plans.broadcast_lookup_clicks, plans.BROADCAST_LOOKUP_CLICKS_SQL),
    (plans.keyword_search_contains, plans.KEYWORD_SEARCH_CONTAINS_SQL),
    (plans.count_by_value_pages, plans.COUNT_BY_VALUE_PAGES_SQL),
    (plans.group_collect_session_pages, plans.GROUP_COLLECT_SESSION_PAGES_SQL),
    (plans.global_click_totals, plans.GLOBAL_CLICK_TOTALS_SQL),
    (plans.action_log_ingest, plans.ACTION_LOG_INGEST_SQL),
    (plans.count_map_categories, plans.COUNT_MAP_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
