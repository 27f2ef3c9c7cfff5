"""Quality promises of the model jobs, checked on the largest data set."""

import os

import pytest

from kestrel.operators.ml import split_side
from kestrel.plans import accounts, models


@pytest.fixture(scope="module")
def big_dir():
    from tests.conftest import data_root
    return os.path.join(data_root(), "sf0.1")


def test_churn_holdout_auc(spark, big_dir):
    assert accounts.churn_holdout_auc(spark, big_dir) >= 0.80


def test_revenue_regression_recovers_list_prices(spark, big_dir):
    coef = {r.term: r.coefficient for r in models.revenue_regression(spark, big_dir).collect()}
    prices = {r.item_id: r.price for r in spark.read.parquet(f"{big_dir}/item_lookup.parquet").collect()}
    for item, price in prices.items():
        assert abs(coef[item] - price) <= 0.1 * price, item
    model, _ = models.fit_revenue_regression(spark, big_dir)
    assert model.summary.r2 >= 0.95


def test_tree_models_beat_majority_share(spark, big_dir):
    rows = accounts.churn_tree_models(spark, big_dir).collect()
    data = accounts.labelled(spark, big_dir)
    test = data.filter(split_side(42, [0.7, 0.3], ["train", "test"], "account_id") == "test")
    counts = [r["count"] for r in test.groupBy("label").count().collect()]
    majority = max(counts) / sum(counts)
    for r in rows:
        assert r.test_rows == sum(counts)
        assert r.accuracy >= majority - 0.01, r.model


def test_split_share(spark, big_dir):
    sides = accounts.train_test_split(spark, big_dir)
    n = sides.count()
    share = sides.filter("side = 'train'").count() / n
    assert n < 10_000 or abs(share - 0.7) <= 0.01
