"""Text features of short social posts: TF-IDF, bigram counts and hashed term frequencies.

Posts repeat (same post_id, exact copy) and are counted once. Tokenising and counting
are JVM-side (regex split, explode, aggregate); document frequencies are joined back to
term counts with a broadcast only when the vocabulary is small enough.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedupe import distinct_by_key
from kestrel.operators.joins import broadcast_if_small
from kestrel.operators.ml import sparse_entries
from kestrel.operators.ordering import top_n
from kestrel.session import shared_dir
from kestrel.sources.tables import read_table

# Stop words removed before bigram counting (case ignored).
BIGRAM_STOP_WORDS = ["a", "the", "is", "this", "my", "so", "not", "why", "again", "just", "got"]

# Tokens of TF-IDF: runs of Unicode letters, decimal digits, '#' and '@'.
TERM_SPLIT = r"[^\p{L}\p{Nd}#@]+"


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "social_posts").select("post_id", "text").filter(F.col("text").isNotNull())
    return distinct_by_key(posts, ["post_id"])


def post_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) of each term of each post."""
    posts = distinct_posts(spark, data_dir)
    # N needs only the ids of posts with text, a narrow distinct.
    n = (read_table(spark, data_dir, "social_posts").filter(F.col("text").isNotNull())
         .select("post_id").distinct().select(F.count("*")).scalar())
    terms = posts.select("post_id", F.explode_outer(F.split(F.lower("text"), TERM_SPLIT)).alias("term")).filter(
        F.col("term") != "")
    shared_dir(spark)
    # Term counts feed both the document frequencies and the result: materialise them once.
    tf = terms.groupBy("post_id", "term").agg(F.count("*").alias("tf")).checkpoint(eager=True)
    df = tf.groupBy("term").agg(F.count("*").alias("_df"))
    joined = tf.join(broadcast_if_small(df, max_rows=2_000_000), "term")
    return joined.select("post_id", "term", "tf",
                         (F.col("tf") * F.log((n + 1) / (F.col("_df") + 1))).alias("weight"))


def post_bigram_counts(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent word pairs after stop-word removal, with the posts holding them."""
    posts = distinct_posts(spark, data_dir)
    tokens = RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"\s+", gaps=True,
                            toLowercase=True, minTokenLength=1).transform(posts)
    kept = StopWordsRemover(inputCol="_tokens", outputCol="_kept", stopWords=BIGRAM_STOP_WORDS,
                            caseSensitive=False).transform(tokens)
    grams = NGram(n=2, inputCol="_kept", outputCol="_grams").transform(kept)
    each = grams.select("post_id", F.explode_outer("_grams").alias("bigram")).filter(F.col("bigram").isNotNull())
    # Per (bigram, post) first, then per bigram: occurrences and posts without a distinct count.
    per_post = each.groupBy("bigram", "post_id").agg(F.count("*").alias("_n"))
    counts = per_post.groupBy("bigram").agg(F.sum("_n").alias("occurrences"), F.count("*").alias("posts"))
    return top_n(counts, n, [F.col("occurrences").desc(), F.col("bigram").asc()])


def post_hashed_terms(spark: SparkSession, data_dir: str, buckets: int = 1024) -> DataFrame:
    """Per post, token counts by MurmurHash3 bucket of the lower-cased single-space tokens."""
    posts = distinct_posts(spark, data_dir).withColumn("_tokens", F.split(F.lower("text"), " ", -1))
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=buckets).transform(posts)
    return tf.select("post_id", F.inline(sparse_entries("_tf"))).select(
        "post_id", F.col("index").alias("bucket"), F.col("value").cast("bigint").alias("count"))
