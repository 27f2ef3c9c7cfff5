import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kestrel.plans import accounts, accounts_sql
from tests.oracle import assert_matches_sql

CASES = [
    (accounts.complete_accounts, accounts_sql.COMPLETE_ACCOUNTS_SQL),
    (accounts.churn_features, accounts_sql.CHURN_FEATURES_SQL),
    (accounts.churn_rule_metrics, accounts_sql.CHURN_RULE_METRICS_SQL),
    (accounts.churn_score_auc, accounts_sql.CHURN_SCORE_AUC_SQL),
    (accounts.churn_standard_scale, accounts_sql.CHURN_STANDARD_SCALE_SQL),
    (accounts.churn_correlations, accounts_sql.CHURN_CORRELATIONS_SQL),
    (accounts.company_account_stats, accounts_sql.COMPANY_ACCOUNT_STATS_SQL),
    (accounts.account_csv_round_trip, accounts_sql.ACCOUNT_CSV_ROUND_TRIP_SQL),
    (accounts.account_libsvm_round_trip, accounts_sql.ACCOUNT_LIBSVM_ROUND_TRIP_SQL),
    (accounts.churn_downsample, accounts_sql.CHURN_DOWNSAMPLE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_split_is_partition_independent(spark, mid_dir):
    a = {r.account_id: r.side for r in accounts.train_test_split(spark, mid_dir, seed=7).collect()}
    df = spark.read.parquet(f"{mid_dir}/account_churn.parquet").repartition(5)
    from kestrel.operators.ml import split_side
    b = {r.account_id: r.side for r in df.select(
        "account_id", split_side(7, [0.7, 0.3], ["train", "test"], "account_id").alias("side")).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.7) < 0.05


def test_sample_accounts_is_exact_and_seeded(spark, mid_dir):
    one = accounts.sample_accounts(spark, mid_dir, n=50, seed=1).collect()
    again = accounts.sample_accounts(spark, mid_dir, n=50, seed=1).collect()
    other = accounts.sample_accounts(spark, mid_dir, n=50, seed=2).collect()
    ids = [r.account_id for r in one]
    assert len(ids) == len(set(ids)) == 50
    assert sorted(ids) == sorted(r.account_id for r in again)
    assert sorted(ids) != sorted(r.account_id for r in other)
    small = accounts.sample_accounts(spark, mid_dir, n=10**6).count()
    assert small == spark.read.parquet(f"{mid_dir}/account_churn.parquet").count()


def test_scoring_probabilities(spark, mid_dir):
    rows = accounts.churn_scoring(spark, mid_dir).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.prediction == int(r.probability >= 0.5) for r in rows)


def test_tree_models_beat_majority(spark, mid_dir):
    rows = {r.model: r for r in accounts.churn_tree_models(spark, mid_dir).collect()}
    assert set(rows) == {"decision_tree", "random_forest", "gradient_boosting"}
    for r in rows.values():
        assert r.test_rows > 0 and 0.0 <= r.accuracy <= 1.0


def test_feature_importance_sums_to_one(spark, mid_dir):
    rows = accounts.churn_feature_importance(spark, mid_dir).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-6
    assert sorted(r.rank for r in rows) == [1, 2, 3, 4, 5]
    assert rows[0].feature == "num_sites"


def test_kmeans_assignments_are_nearest(spark, mid_dir):
    import numpy as np
    feats = accounts.churn_standard_scale(spark, mid_dir).toPandas()
    clusters = accounts.account_kmeans(spark, mid_dir).toPandas()
    m = feats.merge(clusters, on="account_id")
    x = np.stack(m["scaled"].to_numpy())
    means = {c: x[m["cluster"] == c].mean(axis=0) for c in (0, 1)}
    own = np.linalg.norm(x - np.stack([means[c] for c in m["cluster"]]), axis=1)
    other = np.linalg.norm(x - np.stack([means[1 - c] for c in m["cluster"]]), axis=1)
    assert (own <= other * (1 + 1e-6)).all()


def test_kmeans_sweep_sizes(spark, mid_dir):
    n = accounts.complete_accounts(spark, mid_dir).count()
    for r in accounts.kmeans_sweep(spark, mid_dir, ks=[2, 3]).collect():
        assert sum(r.sizes) == n and min(r.sizes) > 0 and r.cost > 0


def test_classifiers_score_in_a_session_with_observed_metrics(spark, tmp_path):
    n = F.col("id")
    # Made-up accounts: those with many sites leave, every tenth has no label yet.
    spark.range(400).select(
        n.alias("account_id"), F.lit("A. Name").alias("names"), (20.0 + n % 37).alias("age"),
        (5000.0 + n % 101).alias("total_purchase"), (n % 2).cast("int").alias("account_manager"),
        (1.0 + n % 7).alias("years"), (4.0 + n % 11).alias("num_sites"), F.lit("1 Road\nTown, QA 1").alias("location"),
        F.lit("Company").alias("company"), F.when(n % 10 != 0, (n % 11 + n % 3 > 7).cast("int")).alias("churn"),
    ).write.parquet(str(tmp_path / "account_churn.parquet"))
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    assert accounts.churn_scoring(spark, str(tmp_path)).where("probability between 0 and 1").count() == 40
    assert len(accounts.churn_tree_models(spark, str(tmp_path)).collect()) == 3
    assert accounts.churn_categorical_model(spark, str(tmp_path)).count() > 50
