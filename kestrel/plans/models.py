"""Supervised models over shop and document data: revenue regression and a toxicity classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ml import split_side
from kestrel.plans.orders import item_ids, item_quantity, orders
from kestrel.session import new_output_dir
from kestrel.sources.reports import write_report
from kestrel.sources.tables import read_table

DEFAULT_SEED = 42


def fit_revenue_regression(spark: SparkSession, data_dir: str):
    """The fitted least-squares model of order revenue on per-item quantities, and the item ids
    in feature order."""
    ids = item_ids(spark, data_dir)
    rows = orders(spark, data_dir, "purchase_revenue_in_usd", "items").filter(
        F.col("purchase_revenue_in_usd").isNotNull())
    quantities = F.transform(F.array(*[F.lit(i) for i in ids]), lambda i: item_quantity(F.col("items"), i).cast("double"))
    data = rows.select(F.col("purchase_revenue_in_usd").alias("label"), array_to_vector(quantities).alias("features"))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                             elasticNetParam=0.0, fitIntercept=True, solver="auto",
                             standardization=False).fit(data)
    return model, ids


def revenue_regression(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Least-squares coefficients of order revenue on per-item quantities, with intercept.

    ``report_dir`` gets the fit's ``r2`` and ``rmse``.
    """
    model, ids = fit_revenue_regression(spark, data_dir)
    write_report(spark, report_dir or new_output_dir(spark, "revenue_regression_report"),
                 {"r2": model.summary.r2, "rmse": model.summary.rootMeanSquaredError})
    terms = list(zip(ids, [float(c) for c in model.coefficients])) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(terms, "term string, coefficient double")


def toxicity_text_classifier(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                             report_dir: str | None = None) -> DataFrame:
    """Multinomial naive Bayes on word counts, IDF (fitted on training rows) and text length.

    ``report_dir`` gets the hold-out ``f1`` and ``accuracy``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(F.col("toxic").isNotNull())
    data = docs.join(labels, "doc_id").withColumn("label", F.col("toxic").cast("double")).withColumn(
        "length", F.coalesce(F.length("text"), F.lit(0)).cast("double")).withColumn(
        "text", F.coalesce(F.col("text"), F.lit("")))
    side = split_side(seed, [0.7, 0.3], ["train", "test"], "doc_id")
    data = data.withColumn("_side", side).persist()
    train, test = data.filter("_side = 'train'"), data.filter("_side = 'test'")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)\W+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 18),
        IDF(inputCol="counts", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", "length"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial"),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    write_report(spark, report_dir or new_output_dir(spark, "toxicity_classifier_report"), {
        metric: MulticlassClassificationEvaluator(labelCol="label", metricName=metric).evaluate(scored)
        for metric in ("f1", "accuracy")})
    out = scored.select("doc_id", "toxic", F.col("prediction").cast("int").alias("prediction"),
                        vector_to_array("probability")[1].alias("probability"))
    return out
