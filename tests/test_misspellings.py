"""Misspelt athletes: the index of shortened names must find what comparing all pairs finds."""

import random
import re

from racetables.operators.misspellings import match_athletes
from racetables.sources.tables import read_table

from .conftest import data_dir


def plain(name):
    return re.sub(r"\s+", " ", name.lower().replace("ё", "е"))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(people, stored):
    athletes = {}
    for i, name, year, *_ in stored:
        if name is not None:
            athletes[name, year] = min(i, athletes.get((name, year), i))
    out = []
    for i, name, year, *_ in people:
        near = [(i, key, stored_name, edits(plain(name), plain(stored_name)))
                for (stored_name, born), key in athletes.items() if name is not None and born == year]
        out += [n for n in near if n[-1] < 2] or [(i, None, None, None)]
    return sorted(out, key=str)


def found(people, stored):
    return sorted(map(tuple, match_athletes(people, stored).select("participant_id", "stored_id", "stored_name", "edits").collect()), key=str)


def test_all_names_of_few_letters(spark):
    # Made up for the test: short names of few letters have many repeats and neighbours.
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("аабё А ") for _ in range(rng.randrange(6)))
    rows = lambda n: [(i, name(), rng.choice([None, 1990]), None) for i in range(n)]
    stored, people = rows(150), rows(100)
    stored += stored[:9] + [(900, None, 1990, None)]
    people += people[:9] + [(901, None, 1990, None)]
    frame = lambda data: spark.createDataFrame([(i, n, y, t) for i, n, y, t in data], "participant_id long, full_name string, birth_year short, team array<string>")
    assert found(frame(people), frame(stored)) == all_pairs(people, stored)
    assert found(frame(people), frame([])) == all_pairs(people, [])
    assert found(frame([]), frame(stored)) == []


def test_stored_athletes(spark):
    folder = data_dir("sf0.01")
    people, stored = (read_table(spark, folder, t) for t in ("partner_participants", "participants"))
    expected = all_pairs(people.collect(), stored.collect())
    assert found(people, stored) == expected and any(e[-1] == 0 for e in expected)
    plan = match_athletes(people, stored)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
