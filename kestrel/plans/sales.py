"""The shop's sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.calendar import calendar_for_join
from kestrel.plans.orders import flatten_purchase_lines, with_user_id
from kestrel.session import new_output_dir

PERIODS = ["year_and_week", "year_and_month", "year_and_season"]


def sales_fact_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every order line with its item, user and trading period looked up; written and read back.

    Each lookup has one row per key, so none adds a line, and lines without a match stay.
    """
    lines = flatten_purchase_lines(spark, data_dir).withColumns(
        {"_email": F.col("email"), "order_date": F.to_date("transaction_ts")})
    periods = calendar_for_join(spark, data_dir, *PERIODS).withColumnRenamed("date", "order_date")
    out = table_dir or new_output_dir(spark, "sales")
    (with_user_id(lines, spark, data_dir).join(periods, "order_date", "left")
     .select("order_id", "line_no", "item_id", "item_name", "quantity", "item_revenue_in_usd", "user_id", "order_date", *PERIODS)
     .write.parquet(out))
    return spark.read.parquet(out)
