"""Monthly product sales per market segment, in the shape the segment analyses take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.operators.roles import Roles

#: Products take the place of interests, and market segments that of clients.
PRODUCTS = Roles(client="c_mktsegment", interest="p_partkey", value="sales", key="p_partkey", name="p_name", version=None)


def monthly_sales(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Sales per market segment, product and month of the order, rounded to 2 places.

    Lines without a price, an order, its date, or a customer with a segment are left out. Lines are
    summed per order and product before they meet their orders.
    """
    lines = lineitem.where("l_extendedprice is not null").groupBy("l_orderkey", "l_partkey").agg(F.sum("l_extendedprice").alias("price"))
    placed = orders.where("o_orderdate is not null").select(
        F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("c_custkey"), F.trunc("o_orderdate", "month").alias("month_year"))
    buyers = customer.where("c_mktsegment is not null").select("c_custkey", "c_mktsegment")
    sold = lines.join(placed.join(buyers, "c_custkey"), "l_orderkey")
    return sold.groupBy("c_mktsegment", F.col("l_partkey").alias("p_partkey"), "month_year").agg(F.round(F.sum("price"), 2).alias("sales"))
