"""Access to the shop, jobs, accounts, ratings and posts tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Readers prune columns and push filters down to the scan because every job selects
only what it uses before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import prepare

# Tables of the shop and jobs data set, in the order the catalog report lists them.
SHOP_TABLES = [
    "shop_events", "event_envelopes", "user_profiles", "user_updates", "purchases",
    "item_lookup", "job_postings", "stored_jobs", "trading_months", "account_churn",
    "ratings", "social_posts",
]

ITEM_DDL = ("struct<coupon:string,item_id:string,item_name:string,"
            "item_revenue_in_usd:double,price_in_usd:double,quantity:bigint>")

# Declared layout of the landed clickstream event files.
SHOP_EVENTS_DDL = (
    "device string, "
    "ecommerce struct<purchase_revenue_in_usd:double,total_item_quantity:bigint,unique_items:bigint>, "
    "event_name string, event_previous_timestamp bigint, event_timestamp bigint, "
    "geo struct<city:string,state:string>, "
    f"items array<{ITEM_DDL}>, "
    "traffic_source string, user_first_touch_timestamp bigint, user_id string"
)

# Declared layout of the landed order files.
PURCHASES_DDL = (
    "order_id bigint, email string, transaction_timestamp bigint, total_item_quantity bigint, "
    f"purchase_revenue_in_usd double, unique_items bigint, items array<{ITEM_DDL}>"
)

USERS_DDL = "user_id string, user_first_touch_timestamp bigint, email string, updated timestamp_ntz"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, ddl: str | None = None) -> DataFrame:
    """Read one table of a data folder, with a declared schema when one is given."""
    prepare(spark)
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(data_dir, name))


def utc_ts(col) -> F.Column:
    """A wall-clock UTC timestamp column as an instant (``timestamp``) under a UTC session."""
    return F.col(col).cast("timestamp") if isinstance(col, str) else col.cast("timestamp")


def sql_over(spark: SparkSession, views: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL text over DataFrames registered as temporary views under the given names.

    ``args`` are named parameters (``:name`` in the text), so values are never pasted
    into the SQL string.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
