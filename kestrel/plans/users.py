"""User table changes: merge an update batch, normalise e-mails, assign keys, append sources.

Changes are functions from DataFrames to the new table: each job writes the changed
table to a new folder (never over the files it reads) and returns the rows it reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import normalize_email
from kestrel.operators.ordering import global_ordinal
from kestrel.session import new_output_dir
from kestrel.sources.tables import USERS_DDL, read_table, utc_ts

USER_COLUMNS = ["user_id", "user_first_touch_timestamp", "email", "updated"]


def merge_users(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current users with an update batch applied, newest version of each user winning.

    Candidates are the user's current row and its batch rows (repeats change nothing). The
    winner has the greatest ``updated``; on a tie a non-null e-mail beats null, then the
    larger e-mail. ``user_first_touch_timestamp`` is the smallest non-null value among
    the candidates. One aggregate per user: combining map-side, it is idempotent (merging
    the same batch again changes nothing) and copes with a user holding many updates.
    """
    # Exact repeats cannot change the winner or the minimum, so no de-duplication shuffle.
    cands = current.select(*USER_COLUMNS).unionByName(batch.select(*USER_COLUMNS))
    order = F.struct(F.col("updated"), F.col("email").isNotNull(), F.col("email"))
    winner = F.max_by(F.struct("email", "updated"), order)
    return cands.groupBy("user_id").agg(
        F.min("user_first_touch_timestamp").alias("user_first_touch_timestamp"),
        winner.alias("_w"),
    ).select("user_id", "user_first_touch_timestamp", F.col("_w.email").alias("email"),
             F.col("_w.updated").alias("updated"))


def upsert_users(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the update batch into the users table, write it, and return it as written."""
    current = read_table(spark, data_dir, "user_profiles", USERS_DDL)
    batch = read_table(spark, data_dir, "user_updates", USERS_DDL)
    out = table_dir or new_output_dir(spark, "users")
    merge_users(current, batch).write.mode("errorifexists").parquet(out)
    merged = spark.read.parquet(out)
    return merged.select("user_id", "user_first_touch_timestamp", "email", utc_ts("updated").alias("updated"))


def email_versions(states: DataFrame) -> DataFrame:
    """The periods in which each user had one e-mail, from rows of (user_id, email, updated).

    Rows of one user and time are settled as ``merge_users`` settles them: a known e-mail beats
    null, then the larger one. A row that repeats the e-mail before it is no new version. Each
    version lasts until the next begins, so a user's periods have neither gaps nor overlaps, and
    adding the same rows again changes nothing.
    """
    by_time = Window.partitionBy("user_id").orderBy("updated")
    settled = states.groupBy("user_id", "updated").agg(F.max("email").alias("email"))
    changed = ((F.row_number().over(by_time) == 1)
               | ~F.col("email").eqNullSafe(F.lag("email").over(by_time)))
    versions = settled.withColumn("_changed", changed).where("_changed")
    until = F.lead("updated").over(by_time)
    return versions.select("user_id", F.row_number().over(by_time).alias("version_no"), "email",
                           F.col("updated").alias("valid_from"), until.alias("valid_to"),
                           until.isNull().alias("is_current"))


def user_version_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the history of every user's e-mail, from the users table and the update batch."""
    states = [read_table(spark, data_dir, name, USERS_DDL).select("user_id", "email", "updated")
              for name in ("user_profiles", "user_updates")]
    out = table_dir or new_output_dir(spark, "user_history")
    email_versions(states[0].unionByName(states[1])).write.parquet(out)
    return spark.read.parquet(out).withColumns({x: utc_ts(x) for x in ("valid_from", "valid_to")})


def normalize_user_emails(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = dt.datetime(2026, 2, 1),
                          table_dir: str | None = None) -> DataFrame:
    """Trim and lower-case e-mails that need it, stamping ``updated`` with ``as_of``.

    Every assignment sees the old values. The whole table is written with the changes;
    the changed rows are returned as they are after the change.
    """
    users = read_table(spark, data_dir, "user_profiles", USERS_DDL)
    clean = normalize_email("email")
    changed = F.coalesce(F.col("email") != clean, F.lit(False))
    stamp = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    updated = users.withColumn("_changed", changed).withColumns({
        "email": F.when(changed, clean).otherwise(F.col("email")),
        "updated": F.when(changed, stamp).otherwise(F.col("updated")),
    })
    out = table_dir or new_output_dir(spark, "users_normalized")
    updated.drop("_changed").write.mode("errorifexists").parquet(out)
    return updated.filter("_changed").select(
        "user_id", "user_first_touch_timestamp", "email", utc_ts("updated").alias("updated"))


def assign_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive integer keys, after the existing users, for users only in the batch.

    New users are ordered by earliest ``updated`` then ``user_id``; the i-th gets K + i,
    K being the number of current user rows. Numbering is distributed (range-sorted
    partitions plus per-partition offsets), never one task over all new users.
    """
    current = read_table(spark, data_dir, "user_profiles", USERS_DDL)
    batch = read_table(spark, data_dir, "user_updates", USERS_DDL)
    new = (batch.join(current.select("user_id"), "user_id", "left_anti")
           .groupBy("user_id").agg(F.min("updated").alias("first_seen")))
    k = current.select(F.count("*")).scalar()
    numbered = global_ordinal(new, [F.col("first_seen").asc(), F.col("user_id").asc()], "_i")
    return numbered.select("user_id", (k + F.col("_i")).cast("bigint").alias("user_key"),
                           utc_ts("first_seen").alias("first_seen"))


def user_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and the update batch appended, tagged by source, padded with a null note column."""
    profiles = read_table(spark, data_dir, "user_profiles", USERS_DDL).withColumn("source", F.lit("profiles"))
    updates = read_table(spark, data_dir, "user_updates", USERS_DDL).withColumn("source", F.lit("updates"))
    notes = spark.createDataFrame([], "batch_note string")
    both = profiles.unionByName(updates).unionByName(notes, allowMissingColumns=True)
    return both.select("user_id", "email", utc_ts("updated").alias("updated"),
                       "user_first_touch_timestamp", "source", "batch_note")
