"""Warehouse jobs: catalog tables loaded from text files, and SQL over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from eventide.session import work_dir
from eventide.sources.catalog import publish_table
from eventide.sources.delimited import read_text_table
from eventide.sources.tables import SCHEMAS

# Catalog tables and the declared schemas of their columns.
WAREHOUSE_TABLES = {"user_visit_action": SCHEMAS["visit_actions"], "product_info": SCHEMAS["products"], "city_info": SCHEMAS["cities"]}

CLICK_DETAIL_QUERY = """
SELECT a.*, p.product_name, c.area, c.city_name
FROM user_visit_action a
JOIN product_info p ON a.click_product_id = p.product_id
JOIN city_info c ON a.city_id = c.city_id
WHERE a.click_product_id <> -1
"""


def click_detail_table(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Load text files into the warehouse tables and store the wide click table that reports read.

    ``files`` maps each name in ``WAREHOUSE_TABLES`` to its tab-delimited files.  The
    result is the catalog table ``click_detail``: every click on a known product in a
    known city, with the product's name and the city's name and area.  A second run
    replaces all four tables.
    """
    for name, schema in WAREHOUSE_TABLES.items():
        publish_table(read_text_table(spark, files[name], schema), name, work_dir(spark, name))
    return publish_table(spark.sql(CLICK_DETAIL_QUERY), "click_detail", work_dir(spark, "click-detail"))


CLICK_DETAIL_TABLE_SQL = """
SELECT a.*, p.product_name, c.area, c.city_name
FROM visit_actions a JOIN products p ON a.click_product_id = p.product_id JOIN cities c ON a.city_id = c.city_id
WHERE a.click_product_id <> -1
"""
