"""Customer churn accounts: features, classifiers, clustering, metrics, samples and round trips.

Model fits run on MLlib (distributed gradient steps, tree and k-means aggregations); only
fitted parameters and metric values come back to the driver, never account rows.
Deterministic parts (features, scaling, metrics, splits, samples) are exact DataFrame
expressions so they can be checked against SQL.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ml import confusion_metrics, exact_auc, hash_unit, split_side, stored_model
from kestrel.operators.ordering import global_ordinal, top_n
from kestrel.operators.stats import exact_median
from kestrel.session import new_output_dir
from kestrel.sources.files import read_csv, write_csv
from kestrel.sources.reports import write_report
from kestrel.sources.tables import read_table, utc_ts

FEATURES = ["age", "total_purchase", "account_manager", "years", "num_sites"]
REQUIRED = ["age", "total_purchase", "years", "num_sites"]
DEFAULT_SEED = 42

ACCOUNT_DDL = ("account_id bigint, names string, age double, total_purchase double, account_manager int, "
               "years double, num_sites double, onboard_date timestamp, location string, company string, "
               "churn int")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_churn")


def complete(df: DataFrame) -> DataFrame:
    """Rows with every required model feature present."""
    return df.na.drop(subset=REQUIRED)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with a churn label, features assembled into ``features``."""
    rows = complete(accounts(spark, data_dir)).filter(F.col("churn").isNotNull())
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.withColumn("label", F.col("churn").cast("double")))


def complete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with all model features present; the rest are counted and dropped."""
    df = accounts(spark, data_dir)
    kept = complete(df)
    return kept.select("account_id", "names", "age", "total_purchase", "years", "num_sites",
                       "account_manager", "churn")


def state_of(location) -> F.Column:
    """Two letters after the last ', ' of the address's last line."""
    last_line = F.substring_index(location, "\n", -1)
    return F.substring(F.substring_index(last_line, ", ", -1), 1, 2)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features plus a one-hot state block (most frequent state first, last dropped)."""
    rows = complete(accounts(spark, data_dir)).withColumn("state", state_of(F.col("location")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="_state_idx", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCol="_state_idx", outputCol="_state_vec", dropLast=True),
        VectorAssembler(inputCols=FEATURES + ["_state_vec"], outputCol="_features"),
    ])
    out = pipeline.fit(rows).transform(rows)
    return out.select("account_id", "state", F.col("_state_idx").cast("int").alias("state_index"),
                      vector_to_array("_features").alias("features"),
                      F.col("churn").cast("double").alias("label"))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     weights=(0.7, 0.3)) -> DataFrame:
    """Each account's side ('train' or 'test'), fixed by seed and account id alone."""
    return accounts(spark, data_dir).select(
        "account_id", split_side(seed, list(weights), ["train", "test"], "account_id").alias("side"))


def _split(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    side = split_side(seed, [0.7, 0.3], ["train", "test"], "account_id")
    tagged = df.withColumn("_side", side)
    return tagged.filter("_side = 'train'").drop("_side"), tagged.filter("_side = 'test'").drop("_side")


def churn_categorical_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                            table_dir: str | None = None) -> DataFrame:
    """Hold-out scores of a churn classifier on categories (state, account manager) and numbers.

    Each category becomes its own sparse feature, so none is ranked above another. A state that no
    training account has gets a feature of its own, without weight. The scores are written under
    ``table_dir`` with the area under their ROC curve in ``report``.
    """
    numbers, categories = ["age", "total_purchase", "years", "num_sites"], ["state", "account_manager"]
    rows = (accounts(spark, data_dir).na.drop(subset=["churn", *numbers])
            .withColumns({"state": state_of(F.col("location")), "label": F.col("churn").cast("double")}))
    indexed, encoded = [f"_{x}_index" for x in categories], [f"_{x}" for x in categories]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=numbers + encoded, outputCol="features"),
        _churn_classifier(),
    ])
    train, test = _split(rows, seed)
    out = table_dir or new_output_dir(spark, "churn_holdout")
    probability = vector_to_array("probability")[1]
    (stored_model(spark, pipeline.fit(train)).transform(test).select(
        "account_id", "state", F.col("churn").cast("int").alias("label"), probability.alias("probability"),
        (probability >= 0.5).cast("int").alias("prediction")).write.parquet(f"{out}/scores"))
    scores = spark.read.parquet(f"{out}/scores")
    write_report(spark, f"{out}/report", {"auc": exact_auc(scores, "label", "probability").first()["auc"]})
    return scores


def _churn_classifier() -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)


def churn_holdout_auc(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> float:
    """Area under the ROC curve, from probabilities, of the classifier fitted on the 70%
    side of the seeded split and scored on the 30% side."""
    data = labelled(spark, data_dir)
    train, test = _split(data, seed)
    scored = stored_model(spark, _churn_classifier().fit(train)).transform(test)
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                         metricName="areaUnderROC").evaluate(scored)


def churn_scoring(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                  model_dir: str | None = None) -> DataFrame:
    """Fit logistic regression, check hold-out AUC, refit on all labels, score new accounts.

    ``model_dir`` gets the refitted model (``model``) and the hold-out AUC (``report``).
    """
    out = model_dir or new_output_dir(spark, "churn_model")
    write_report(spark, f"{out}/report", {"holdout_auc": churn_holdout_auc(spark, data_dir, seed)})
    data = labelled(spark, data_dir).persist()
    model = stored_model(spark, _churn_classifier().fit(data), f"{out}/model")
    data.unpersist()
    new = complete(accounts(spark, data_dir)).filter(F.col("churn").isNull())
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(new))
    p = vector_to_array("probability")[1]
    return scored.select("account_id", "names", "company", p.alias("probability"),
                         (p >= 0.5).cast("int").alias("prediction"))


def churn_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and ratios of the rule 'churn when num_sites >= 10'."""
    rows = accounts(spark, data_dir).filter(F.col("churn").isNotNull() & F.col("num_sites").isNotNull())
    scored = rows.select("churn", (F.col("num_sites") >= 10).cast("int").alias("prediction"))
    return confusion_metrics(scored, "churn", "prediction")


def churn_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of num_sites as a churn score."""
    rows = accounts(spark, data_dir).filter(F.col("churn").isNotNull() & F.col("num_sites").isNotNull())
    return exact_auc(rows.select("churn", "num_sites"), "churn", "num_sites")


def downsample_positives(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """All negatives plus exactly round(P * 4 * P / rows) positives chosen by seeded hash.

    The positives are numbered in hash order with a distributed ordinal and the first k
    kept, so the count is exact and no task holds all positives.
    """
    stats = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count("*").alias("n")).first()
    p, n = stats.p, stats.n
    k = min(p, int(p * 4 * (p / n) + 0.5)) if n else 0
    positives = df.filter(F.col(label) == 1).withColumn("_u", hash_unit(seed, key))
    numbered = global_ordinal(positives, [F.col("_u").asc(), F.col(key).asc()], "_i")
    kept = numbered.filter(F.col("_i") <= k).drop("_u", "_i")
    return df.filter(F.col(label) == 0).unionByName(kept)


def churn_downsample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Class balance after keeping all negatives and a set share of positives."""
    rows = accounts(spark, data_dir).filter(F.col("churn").isNotNull()).select("account_id", "churn")
    kept = downsample_positives(rows, "churn", "account_id", seed)
    counts = kept.groupBy("churn").agg(F.count("*").alias("kept"))
    total = kept.select(F.count("*")).scalar()
    return counts.withColumn("share", F.col("kept") / total)


def scale_by_std(df: DataFrame, cols: list[str]) -> F.Column:
    """The columns divided by their sample standard deviation (0.0 where it is 0), as an array."""
    stds = df.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    parts = [F.lit(0.0) if not stds[c] else (F.col(c).cast("double") / F.lit(stds[c])) for c in cols]
    return F.array(*parts)


def churn_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled by their sample standard deviation, without centring."""
    rows = complete(accounts(spark, data_dir))
    return rows.select("account_id", scale_by_std(rows, FEATURES).alias("scaled"))


def churn_tree_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out accuracy of a decision tree, a random forest and boosted trees on one split."""
    data = labelled(spark, data_dir).persist()
    train, test = _split(data, seed)
    train, test = train.persist(), test.persist()
    models = {
        "decision_tree": DecisionTreeClassifier(seed=seed),
        "random_forest": RandomForestClassifier(numTrees=50, seed=seed),
        "gradient_boosting": GBTClassifier(maxIter=20, seed=seed),
    }
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    test_rows = test.count()
    results = [(name, float(evaluator.evaluate(stored_model(spark, m.fit(train)).transform(test))), test_rows)
               for name, m in models.items()]
    for d in (train, test, data):
        d.unpersist()
    return spark.createDataFrame(results, "model string, accuracy double, test_rows bigint")


def churn_feature_importance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Features ranked by random-forest importance (importances sum to 1)."""
    forest = RandomForestClassifier(numTrees=50, seed=seed).fit(labelled(spark, data_dir))
    imp = forest.featureImportances.toArray()
    pairs = sorted(zip(FEATURES, [float(x) for x in imp]), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(pairs)],
                                 "feature string, importance double, rank int")


def _scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = complete(accounts(spark, data_dir))
    return rows.select("account_id", array_to_vector(scale_by_std(rows, FEATURES)).alias("features"))


def account_kmeans(spark: SparkSession, data_dir: str, k: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Two clusters of accounts on scaled features, run to convergence."""
    feats = _scaled_features(spark, data_dir).persist()
    model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0).fit(feats)
    out = model.transform(feats).select("account_id", F.col("prediction").cast("int").alias("cluster"))
    return out


def kmeans_sweep(spark: SparkSession, data_dir: str, ks=range(2, 9), seed: int = DEFAULT_SEED) -> DataFrame:
    """Within-cluster squared distance and cluster sizes for each k, features persisted once."""
    feats = _scaled_features(spark, data_dir).persist()
    rows = []
    for k in ks:
        model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0).fit(feats)
        sizes = sorted((int(s) for s in model.summary.clusterSizes), reverse=True)
        rows.append((k, float(model.summary.trainingCost), sizes))
    feats.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, sizes array<bigint>")


def churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric churn columns, over rows where both are set."""
    cols = FEATURES + ["churn"]
    df = accounts(spark, data_dir)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            tag = f"{a}__{b}"
            aggs += [F.covar_samp(x, y).alias(f"c_{tag}"), F.stddev_samp(x).alias(f"sa_{tag}"),
                     F.stddev_samp(y).alias(f"sb_{tag}"), F.count_if(both).alias(f"n_{tag}")]
            pairs.append((a, b, tag))
    wide = df.agg(*aggs)

    def r(t: str) -> F.Column:
        return F.try_divide(F.col(f"c_{t}"), F.col(f"sa_{t}") * F.col(f"sb_{t}"))

    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.when((F.col(f"sa_{t}") > 0) & (F.col(f"sb_{t}") > 0), r(t)).alias("r"),
                 F.col(f"n_{t}").alias("n")) for a, b, t in pairs])))


def sample_accounts(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) accounts drawn without replacement, reproducibly by seed."""
    df = accounts(spark, data_dir).withColumn("_u", hash_unit(seed, "account_id"))
    return top_n(df, n, [F.col("_u").asc(), F.col("account_id").asc()], "_rank").select(
        "account_id", "names", "churn")


def company_account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: accounts, labelled accounts, churn rate, exact median purchase, newest onboarding."""
    df = accounts(spark, data_dir)
    base = df.groupBy("company").agg(
        F.count("*").alias("accounts"), F.count("churn").alias("labelled"),
        F.avg("churn").alias("churn_rate"), F.max("onboard_date").alias("newest_onboard"))
    med = exact_median(df, "total_purchase", "median_purchase", keys=["company"])
    return base.join(med, "company", "left").select(
        "company", "accounts", "labelled", "churn_rate", "median_purchase",
        utc_ts("newest_onboard").alias("newest_onboard"))


def account_csv_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Accounts written as CSV (header per file, quoted fields) and read back with a declared schema."""
    df = accounts(spark, data_dir).withColumn("onboard_date", utc_ts("onboard_date"))
    out = folder or new_output_dir(spark, "accounts_csv")
    write_csv(df, out)
    return read_csv(spark, out, ACCOUNT_DDL)


def account_libsvm_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Labelled feature rows exported as sparse 'label index:value' text and read back."""
    rows = complete(accounts(spark, data_dir)).filter(F.col("churn").isNotNull())
    pairs = F.filter(F.arrays_zip(F.sequence(F.lit(1), F.lit(len(FEATURES))).alias("i"),
                                  F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("v")),
                     lambda x: x["v"] != 0)
    label = F.col("churn").cast("double").cast("string")
    entries = F.array_join(F.transform(pairs, lambda x: F.concat(x["i"].cast("string"), F.lit(":"),
                                                                 x["v"].cast("string"))), " ")
    line = F.when(F.size(pairs) > 0, F.concat_ws(" ", label, entries)).otherwise(label)
    out = folder or new_output_dir(spark, "accounts_libsvm")
    rows.select(line.alias("value")).write.mode("errorifexists").text(out)
    back = spark.read.format("libsvm").option("numFeatures", str(len(FEATURES))).load(out)
    return back.select("label", vector_to_array("features").alias("features"))
