import numpy as np

from kestrel.plans import ratings


def test_best_unseen_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(1)
    users, items = rng.normal(size=(60, 5)).round(1), rng.normal(size=(900, 5)).round(1) * rng.exponential(size=(900, 1)).round(1)
    items[100:110] = items[50]  # ties
    seen = [(int(u), int(i)) for u in range(60) for i in np.argsort(-(items @ users[u]))[:u]]
    seen += [(59, i) for i in range(2, 900) if (59, i) not in set(seen)]  # fewer than three left
    found = ratings.best_unseen(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "id int, features array<double>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id long, features array<double>"),
        spark.createDataFrame(seen, "user int, item long"), 3, block_items=250).collect()
    known = set(seen)
    for u in range(60):
        scores = items @ users[u]
        left = sorted((i for i in range(900) if (u, i) not in known), key=lambda i: (-round(scores[i], 9), i))[:3]
        mine = sorted((r["rank"], r["item"], r["score"]) for r in found if r["user"] == u)
        assert [r[0] for r in mine] == list(range(1, len(left) + 1))
        assert np.allclose([r[2] for r in mine], scores[left]) and not {(u, r[1]) for r in mine} & known
