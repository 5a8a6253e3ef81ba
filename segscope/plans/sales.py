"""The segment analyses on product sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.operators import segments
from segscope.operators.sales import PRODUCTS, monthly_sales
from segscope.sources import read_table


def product_sales_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market segment's products with the strongest and the weakest best months."""
    lineitem, orders, customer, part = (read_table(spark, data_dir, name) for name in ("lineitem", "orders", "customer", "part"))
    peaks = segments.peak_rows(monthly_sales(lineitem, orders, customer), part, roles=PRODUCTS)
    return segments.top_bottom_peaks(peaks, roles=PRODUCTS)
