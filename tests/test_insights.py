"""Model, graph and audience analyses against SQL, direct solutions and hand-worked cases."""

import datetime as dt
import math
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import affinity, bursts, cube, groups, leniency, related, taste
from revlens.sources import tables


# Leniency


def solved_directly(rows, damping=5.0):
    items, people = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
    equations = np.zeros((len(rows) + len(people), len(items) + len(people)))
    target = np.zeros(len(equations))
    for k, (person, item, rating) in enumerate(rows):
        equations[k, items.index(item)] = equations[k, len(items) + people.index(person)] = 1
        target[k] = rating
    for k in range(len(people)):
        equations[len(rows) + k, len(items) + k] = math.sqrt(damping)
    return dict(zip(items, np.linalg.lstsq(equations, target, rcond=None)[0]))


def test_fair_ratings_of_the_worked_example(spark):
    rows = [("A", "X", 5.0), ("A", "Y", 5.0), ("B", "Y", 2.0), ("B", "Z", None)]
    found = leniency.leniency_adjusted_ratings(spark.createDataFrame(rows, "reviewer_id string, item_id string, rating double"))
    assert {r.item_id: (r.n, r.avg_rating, round(r.fair_rating, 3)) for r in found.collect()} == {"X": (1, 5.0, 4.75), "Y": (2, 3.5, 3.5)}


def test_fair_ratings_equal_a_direct_solution(spark):
    random.seed(1)
    rows = [(f"r{min(int(random.expovariate(0.1)), 40)}", f"i{random.randrange(25)}", float(random.randint(0, 5))) for _ in range(900)]
    rows += [(f"alone{i}", "hot", 5.0) for i in range(50)] + [("fan", f"own{i}", 5.0) for i in range(60)] + rows[:20]
    found = leniency.leniency_adjusted_ratings(spark.createDataFrame(rows, "reviewer_id string, item_id string, rating double"))
    want = solved_directly(rows)
    found = {r.item_id: r.fair_rating for r in found.collect()}
    assert found.keys() == want.keys() and all(abs(found[i] - want[i]) < 2e-4 for i in want)


def test_no_ratings_give_no_fair_ratings(spark):
    none = spark.createDataFrame([("A", "X", None)], "reviewer_id string, item_id string, rating double")
    assert leniency.leniency_adjusted_ratings(none).count() == 0


# Learned tastes


def test_backtest_without_earlier_ratings(spark):
    none = spark.createDataFrame([], "reviewer_id string, item_id string, rating double, rated_at timestamp")
    judged = taste.backtest(none, "2014-01-01 00:00:00")
    assert judged.columns == ["reviewer_id", "item_id", "rated_at", "rating", "item_mean", "predicted"] and judged.count() == 0


# Dense groups


def test_planted_group_is_found_beside_a_popular_item(spark):
    day = dt.datetime(2012, 1, 1)
    crew = [(f"crew{i}", f"paid{k}", 5.0, day + dt.timedelta(days=30 * k, hours=i)) for i in range(5) for k in range(6)]
    crowd = [(f"crew{i}", "hit", 5.0, day + dt.timedelta(hours=i)) for i in range(5)] + [(f"u{i}", "hit", 5.0, day + dt.timedelta(minutes=i)) for i in range(80)]
    rated = spark.createDataFrame(crew + crowd, "reviewer_id string, item_id string, rating double, rated_at timestamp")
    found = groups.dense_groups(affinity.coordinated_reviewers(rated))
    assert sorted(map(tuple, found.collect())) == [(f"crew{i}", 4, "crew0", 5) for i in range(5)]


def grouped_by_peeling(pairs):
    links = {}
    for a, b in pairs:
        links.setdefault(a, set()).add(b)
        links.setdefault(b, set()).add(a)
    density = {}
    for k in range(1, len(links) + 1):
        left = {n: set(x) for n, x in links.items()}
        while thin := [n for n, x in left.items() if len(x) < k]:
            for n in thin:
                for other in left.pop(n):
                    left.get(other, set()).discard(n)
        density |= dict.fromkeys(left, k)
    found = []
    for n in links:
        group, todo = {n}, [n]
        while todo:
            for other in links[todo.pop()] - group:
                if density[other] >= density[n]:
                    group.add(other)
                    todo.append(other)
        found.append((n, density[n], min(group), len(group)))
    return sorted(found)


def test_dense_groups_equal_plain_peeling(spark):
    worked = list(combinations("ABCD", 2)) + [("A", "E")]
    random.seed(2)
    nodes = [f"n{i:02d}" for i in range(60)]
    rest = {tuple(sorted(random.sample(nodes, 2))) for _ in range(110)} | set(combinations(nodes[:7], 2)) | set(combinations(nodes[20:26], 2))
    for pairs in (worked, sorted(rest)):
        found = groups.dense_groups(spark.createDataFrame(pairs, "reviewer_a string, reviewer_b string"))
        assert sorted(map(tuple, found.collect())) == grouped_by_peeling(pairs)
    assert ("E", 1, "A", 5) in grouped_by_peeling(worked)


# Bursts


@pytest.mark.parametrize("late, bursts_found", [(0, 1), (1, 0)])
def test_burst_ends_after_more_than_a_day(spark, late, bursts_found):
    first = dt.datetime(2012, 2, 28, 23, 30)
    times = [first, first + dt.timedelta(hours=24), first + dt.timedelta(hours=48, seconds=late)]
    rows = [(f"r{i}", "X", stars, t) for i, (t, stars) in enumerate(zip(times, (5.0, 4.0, None)))]
    rows += [("r0", "X", 5.0, first), ("r9", "X", 5.0, dt.datetime(2013, 1, 1)), ("r8", "X", 5.0, None)]
    found = bursts.rating_bursts(spark.createDataFrame(rows, "reviewer_id string, item_id string, rating double, rated_at timestamp")).collect()
    assert len(found) == bursts_found
    if found:
        assert tuple(found[0]) == ("X", times[0], times[2], 3, 3, 50.0, 100.0)


# Related products


def ranked_directly(nodes, links, passed_on=0.85):
    nodes = sorted(nodes)
    steps = np.full((len(nodes), len(nodes)), 1 / len(nodes))
    for k, node in enumerate(nodes):
        own = {b: w for (a, b), w in links.items() if a == node}
        if own:
            steps[:, k] = [own.get(other, 0) / sum(own.values()) for other in nodes]
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - passed_on * steps, np.full(len(nodes), (1 - passed_on) / len(nodes)))))


def test_related_ranking_equals_a_direct_solution(spark):
    lines = [
        ("A", '{"also_bought": ["B", "C", "A"], "also_viewed": ["B"]}'), ("A", '{"bought_together": ["B"]}'), ("A", '{"bought_together": ["B"]}'),
        ("B", '{"also_viewed": ["C", "D"]}'), ("C", '{"also_bought": ["A"]}'), ("E", None), ("F", "[1]"), ("G", "no list"), ("H", '{"also_bought": ["H", "E"]}'),
    ]
    found = related.related_ranking(spark.createDataFrame(lines, "asin string, related string")).collect()
    want = ranked_directly("ABCDEFGH", {("A", "B"): 3, ("A", "C"): 1, ("B", "C"): 1, ("B", "D"): 1, ("C", "A"): 1, ("H", "E"): 1})
    assert {r.item_id: r.links_in for r in found} == {"A": 1, "B": 1, "C": 2, "D": 1, "E": 1, "F": 0, "G": 0, "H": 0}
    assert all(abs(r.score / want[r.item_id] - 1) < 1e-3 for r in found) and abs(sum(r.score for r in found) - 1) < 1e-9


def test_related_ranking_of_landed_products(spark, sf001):
    products = tables.product_meta(spark, sf001)
    found = {r.item_id: r.score for r in related.related_ranking(products).collect()}
    links = {(r.item_id, r.to_id): r.weight for r in related.related_links(products).collect() if r.item_id != r.to_id}
    want = ranked_directly(found, links)
    assert len(links) > 100 and all(abs(found[i] / want[i] - 1) < 1e-3 for i in want)


# Cube, audiences and brand sets


def test_cube_keeps_undated_reviews_apart_from_totals(spark):
    rows = [("c", "", None, "1.50", 5.0), ("c", "b", dt.date(2012, 3, 1), "2.00", None)]
    facts = spark.createDataFrame(rows, "category string, brand string, review_date date, price string, rating double")
    found = cube.report_cube(facts.withColumn("price", F.col("price").cast("decimal(12,2)")))
    by_year = {(r.year, r.all_years): r.n for r in found.where("all_categories and all_brands and all_months").collect()}
    assert by_year == {(None, True): 2, (None, False): 1, (2012, False): 1}
    assert cube.report_cube(facts.where("false")).count() == 0
