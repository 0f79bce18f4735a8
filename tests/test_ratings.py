"""Ratings against a dense solver, and the laws they must obey."""

import math
import random

import numpy as np
import pytest

from racetables.operators.ratings import athlete_ratings

PEOPLE = "participant_id long, full_name string, birth_year int"
RESULTS = "participant_id long, group_id long, result_time string"


def clock(seconds):
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


@pytest.fixture(scope="module")
def races():
    """Made up for the test: athletes stored under several keys, without birth year, and racing alone."""
    chance = random.Random(8)
    people = [(i, f"A{i % 40}", None if i % 40 == 7 else 1990) for i in range(50)] + [(90, "Alone", 2000), (91, "Idle", 2000)]
    results = [(chance.randrange(50), chance.randrange(12), clock(chance.randrange(1200, 5400))) for _ in range(400)]
    results += [(90, 99, "01:00:00"), (90, 98, "00:10:00"), (3, 1, "00:00:00"), (3, 1, "00:61:00"), (3, 1, None), (3, 1, "1:00:00"), (777, 1, "00:30:00")]
    return people, results


def solved(people, results):
    name = {number: who for number, *who in people}
    counted = [(tuple(name[p]), g, math.log(sum(int(x) * f for x, f in zip(t.split(":"), (3600, 60, 1), strict=True)))) for p, g, t in results if p in name and t and len(t) == 8 and t[3] < "6" and t != "00:00:00"]
    athletes, courses = sorted({a for a, _, _ in counted}, key=str), sorted({g for _, g, _ in counted})
    rows = np.zeros((len(counted) + len(athletes), len(athletes) + len(courses)))
    for k, (a, g, _) in enumerate(counted):
        rows[k, athletes.index(a)] = rows[k, len(athletes) + courses.index(g)] = 1
    rows[len(counted) :, : len(athletes)] = np.eye(len(athletes))
    best = np.linalg.lstsq(rows, np.array([y for _, _, y in counted] + [0] * len(athletes)), rcond=None)[0]
    return {a: (sum(x == a for x, _, _ in counted), math.exp(best[i])) for i, a in enumerate(athletes)}


def rated(spark, people, results):
    found = athlete_ratings(spark.createDataFrame(people, PEOPLE), spark.createDataFrame(results, RESULTS)).collect()
    return {(r.full_name, r.birth_year): (r.starts, r.rating) for r in found}


def test_ratings_equal_a_dense_solver(spark, races):
    expected, found = solved(*races), rated(spark, *races)
    assert found.keys() == expected.keys()
    for who, (starts, rating) in expected.items():
        assert found[who][0] == starts and found[who][1] == pytest.approx(rating, abs=1e-8)
    assert found["Alone", 2000] == (2, pytest.approx(1.0, abs=1e-12))


def test_a_harder_course_changes_no_rating(spark):
    people = [(i, f"A{i}", 1990) for i in range(6)]
    results = [(i, g, clock(600 + 70 * i + 100 * g + 13 * (i * g % 5))) for i in range(6) for g in range(3) if (i + g) % 4]
    slower = [(p, g, clock(3 * sum(int(x) * f for x, f in zip(t.split(":"), (3600, 60, 1), strict=True))) if g == 1 else t) for p, g, t in results]
    before, after = rated(spark, people, results), rated(spark, people, slower)
    assert {who: pytest.approx(r, abs=1e-9) for who, (_, r) in before.items()} == {who: r for who, (_, r) in after.items()}
    assert rated(spark, people, [(1, 1, None)]) == {}
