"""Approximations within their stated error, rings against a brute-force union-find,
and the learned models against simple baselines on held-out rows."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.operators import approx, rings, scoring, recommend
from revlens.plans import catalog


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return catalog.facts(spark, sf001).persist()


def test_distinct_reviewers_within_five_percent(facts):
    exact = {r.category: r.k for r in facts.groupBy("category").agg(F.count_distinct("reviewer_id").alias("k")).collect()}
    est = {r.category: r.reviewers for r in approx.distinct_reviewers_by_category(facts).collect()}
    assert set(est) == set(exact)
    for c, k in exact.items():
        assert abs(est[c] - k) <= 0.05 * k


def test_price_quantiles_are_prices_near_their_rank(facts):
    by_cat = {}
    for r in facts.select("category", F.col("price").cast("double").alias("p")).collect():
        by_cat.setdefault(r.category, []).append(r.p)
    for r in approx.price_quantiles_by_category(facts).collect():
        prices = sorted(by_cat[r.category])
        n = len(prices)
        for value, q in ((r.median_price, 0.5), (r.p90_price, 0.9)):
            assert value in prices
            lo, hi = prices.index(value), n - 1 - prices[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_titles_within_tenth_of_a_percent(facts):
    total = facts.count()
    exact = Counter({r.title: r.n for r in facts.groupBy("title").agg(F.count(F.lit(1)).alias("n")).collect()})
    got = {r.title: r.n for r in approx.top_titles(facts).collect()}
    assert 0 < len(got) <= 10
    for title, n in got.items():
        assert abs(n - exact[title]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    must = {t for t, n in exact.items() if n > tenth + 0.002 * total}
    assert must <= set(got)


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in edges:
        by_hub.setdefault(hub, []).append(node)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    # A long chain, a star around one hot hub, a loner and a repeated edge.
    nodes = [f"n{i:02d}" for i in range(20)]
    edges = [(f"n{i:02d}", f"h{i}") for i in range(8)] + [(f"n{i + 1:02d}", f"h{i}") for i in range(8)]
    edges += [(f"n{i:02d}", "hot") for i in range(10, 18)] + [("n10", "hot"), ("n19", "solo")]
    got = {
        r.node: r.label
        for r in rings.connected_components(
            spark.createDataFrame([(n,) for n in nodes], "node string"),
            spark.createDataFrame(edges, "node string, hub string"),
        ).collect()
    }
    assert got == _brute_components(nodes, edges)


def test_suspect_rings_match_union_find(spark, facts):
    out = rings.suspect_rings(facts, *catalog.PERIOD).collect()
    cands = [r.reviewer_id for r in out]
    scoped = facts.where(F.col("review_date").between(*catalog.PERIOD)).where(F.col("reviewer_id").isin(cands))
    edges = [(r.reviewer_id, r.item_id) for r in scoped.select("reviewer_id", "item_id").distinct().collect()]
    want = _brute_components(cands, edges)
    assert {r.reviewer_id: r.ring for r in out} == want
    sizes = Counter(want.values())
    assert all(r.ring_size == sizes[r.ring] for r in out)


def test_classifier_ranks_held_out_flagged_reviewers_first(spark):
    # The larger table set has enough flagged reviewers for a held-out fold.
    feats = scoring.reviewer_features(catalog.facts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))).persist()
    fold = F.pmod(F.xxhash64("reviewer_id", F.lit(7)), F.lit(5))
    model = scoring.train_classifier(feats.where(fold != 0))
    held = scoring.score_reviewers(feats.where(fold == 0), model).collect()
    pos = [r.score for r in held if r.flagged == 1.0]
    neg = [r.score for r in held if r.flagged == 0.0]
    if not pos:
        pytest.skip("no flagged reviewer in the held-out fold")
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc > 0.9


def test_factorization_is_no_worse_than_mean_on_held_out(spark, sf001):
    from revlens.operators import ingest
    from revlens.sources import tables

    matrix = recommend.rating_matrix(ingest.ratings_from_lines(tables.review_ratings(spark, sf001)))
    indexed, users, items = recommend.with_ids(matrix)
    ids = users.agg(F.min("user"), F.max("user"), F.count_distinct("user"), F.count(F.lit(1))).first()
    assert ids[0] == 0 and ids[1] == ids[3] - 1 and ids[2] == ids[3]
    train, test = recommend.held_out_split(indexed)
    model = recommend.fit_factors(train)
    pred = recommend.predict(model, test)
    mean = train.agg(F.avg("rating")).first()[0]
    rows = pred.collect()
    rmse = math.sqrt(sum((r.rating - r.prediction) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r.rating - mean) ** 2 for r in rows) / len(rows))
    # The landed ratings hold no reviewer-item structure beyond their mean, so
    # the factors must at least not predict worse than the mean.
    assert rows and rmse <= base * 1.01
    some = users.orderBy("reviewer_id").limit(5)
    recs = recommend.recommend(model, some, users, items, k=3)
    assert recs.select("reviewer_id").distinct().count() == 5
    assert recs.groupBy("reviewer_id").count().agg(F.max("count")).first()[0] <= 3
