"""Expected-result SQL (DuckDB dialect) for the post text-feature jobs."""

_POSTS = "(SELECT DISTINCT ON (post_id) post_id, text FROM social_posts WHERE text IS NOT NULL)"

POST_TFIDF_SQL = f"""
WITH p AS {_POSTS},
t AS (SELECT post_id, unnest(regexp_split_to_array(lower(text), '[^\\pL\\p{{Nd}}#@]+')) AS term FROM p),
tf AS (SELECT post_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1)
SELECT post_id, term, tf, tf * ln(((SELECT count(*) FROM p) + 1) / (df + 1)) AS weight
FROM tf JOIN df USING (term)
"""

POST_BIGRAM_COUNTS_SQL = f"""
WITH p AS {_POSTS},
t AS (SELECT post_id, list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\x0B\\f\\r]+'),
             lambda w: w <> '' AND w NOT IN ('a', 'the', 'is', 'this', 'my', 'so', 'not', 'why', 'again', 'just', 'got')) AS w
      FROM p),
g AS (SELECT post_id, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS bigram FROM t
      WHERE len(w) > 1),
c AS (SELECT bigram, count(*) AS occurrences, count(DISTINCT post_id) AS posts FROM g GROUP BY 1)
SELECT bigram, occurrences, posts, CAST(row_number() OVER (ORDER BY occurrences DESC, bigram) AS INTEGER) AS rank
FROM c QUALIFY rank <= 50
"""
