"""Expected-result SQL (DuckDB dialect) for the deterministic churn-account jobs."""

_COMPLETE = ("(SELECT * FROM account_churn WHERE age IS NOT NULL AND total_purchase IS NOT NULL "
             "AND years IS NOT NULL AND num_sites IS NOT NULL)")

COMPLETE_ACCOUNTS_SQL = f"""
SELECT account_id, names, age, total_purchase, years, num_sites, account_manager, churn FROM {_COMPLETE}
"""

CHURN_FEATURES_SQL = f"""
WITH r AS (SELECT *, substr(split_part(split_part(location, chr(10), -1), ', ', -1), 1, 2) AS state
           FROM {_COMPLETE}),
s AS (SELECT state, CAST(row_number() OVER (ORDER BY count(*) DESC, state) - 1 AS INTEGER) AS state_index
      FROM r GROUP BY state),
k AS (SELECT count(*) AS n FROM s)
SELECT r.account_id, r.state, s.state_index,
       [r.age, r.total_purchase, CAST(r.account_manager AS DOUBLE), r.years, r.num_sites]
       || list_transform(range(0, (SELECT n FROM k) - 1),
                         lambda i: CASE WHEN i = s.state_index THEN 1.0 ELSE 0.0 END) AS features,
       CAST(r.churn AS DOUBLE) AS label
FROM r JOIN s ON s.state = r.state
"""

CHURN_RULE_METRICS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE churn = 1 AND num_sites >= 10) AS tp,
         count(*) FILTER (WHERE churn = 0 AND num_sites >= 10) AS fp,
         count(*) FILTER (WHERE churn = 0 AND num_sites < 10) AS tn,
         count(*) FILTER (WHERE churn = 1 AND num_sites < 10) AS fn
  FROM account_churn WHERE churn IS NOT NULL AND num_sites IS NOT NULL
),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS pr, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS rc,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npr, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS nrc
  FROM c
),
f AS (
  SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) END AS f1,
         CASE WHEN npr + nrc > 0 THEN 2 * npr * nrc / (npr + nrc) END AS nf1 FROM m
)
SELECT tp, fp, tn, fn, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       pr AS precision, rc AS recall, f1,
       CASE WHEN tp + fp + tn + fn > 0 THEN (f1 * (tp + fn) + nf1 * (tn + fp)) / (tp + fp + tn + fn) END AS weighted_f1
FROM f
"""

CHURN_SCORE_AUC_SQL = """
WITH r AS (SELECT churn, num_sites FROM account_churn WHERE churn IS NOT NULL AND num_sites IS NOT NULL),
p AS (SELECT num_sites FROM r WHERE churn = 1),
n AS (SELECT num_sites FROM r WHERE churn = 0),
w AS (SELECT sum(CASE WHEN p.num_sites > n.num_sites THEN 1.0 WHEN p.num_sites = n.num_sites THEN 0.5 ELSE 0.0 END) AS wins
      FROM p, n)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0
            THEN wins / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc
FROM w
"""

CHURN_STANDARD_SCALE_SQL = f"""
WITH s AS (SELECT stddev_samp(age) AS a, stddev_samp(total_purchase) AS t, stddev_samp(account_manager) AS m,
                  stddev_samp(years) AS y, stddev_samp(num_sites) AS n FROM {_COMPLETE})
SELECT account_id, [CASE WHEN coalesce(a, 0) = 0 THEN 0.0 ELSE age / a END,
                    CASE WHEN coalesce(t, 0) = 0 THEN 0.0 ELSE total_purchase / t END,
                    CASE WHEN coalesce(m, 0) = 0 THEN 0.0 ELSE account_manager / m END,
                    CASE WHEN coalesce(y, 0) = 0 THEN 0.0 ELSE years / y END,
                    CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE num_sites / n END] AS scaled
FROM {_COMPLETE}, s
"""


def _corr_pairs() -> str:
    cols = ["age", "total_purchase", "account_manager", "years", "num_sites", "churn"]
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(f"""SELECT '{a}' AS a, '{b}' AS b,
  CASE WHEN stddev_samp({a}) FILTER (WHERE {both}) > 0 AND stddev_samp({b}) FILTER (WHERE {both}) > 0
       THEN covar_samp({a}, {b}) FILTER (WHERE {both})
            / (stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both})) END AS r,
  count(*) FILTER (WHERE {both}) AS n
FROM account_churn""")
    return "\nUNION ALL\n".join(parts)


CHURN_CORRELATIONS_SQL = _corr_pairs()

COMPANY_ACCOUNT_STATS_SQL = """
SELECT company, count(*) AS accounts, count(churn) AS labelled, avg(churn) AS churn_rate,
       median(total_purchase) AS median_purchase, max(onboard_date) AS newest_onboard
FROM account_churn GROUP BY company
"""

ACCOUNT_CSV_ROUND_TRIP_SQL = "SELECT * FROM account_churn"

ACCOUNT_LIBSVM_ROUND_TRIP_SQL = f"""
SELECT CAST(churn AS DOUBLE) AS label,
       [age, total_purchase, CAST(account_manager AS DOUBLE), years, num_sites] AS features
FROM {_COMPLETE} WHERE churn IS NOT NULL
"""

CHURN_DOWNSAMPLE_SQL = """
WITH r AS (SELECT churn FROM account_churn WHERE churn IS NOT NULL),
s AS (SELECT count(*) FILTER (WHERE churn = 1) AS p, count(*) FILTER (WHERE churn = 0) AS z, count(*) AS n FROM r),
k AS (SELECT z, least(p, CAST(round(p * 4.0 * p / n) AS BIGINT)) AS kp FROM s)
SELECT 0 AS churn, z AS kept, z / (z + kp) AS share FROM k WHERE z > 0
UNION ALL SELECT 1, kp, kp / (z + kp) FROM k WHERE kp > 0
"""
