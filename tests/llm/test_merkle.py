from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from racetables.llm.merkle import build_manifest, row_digest

SCHEMA = "part string, id long, leaf string, given string, tree string, at int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(digests):
    """The root, and for each leaf the (left, right) siblings on its way up."""
    ways, places = [[] for _ in digests], [*range(len(digests))]
    while len(digests) > 1:
        for way, place in zip(ways, places, strict=True):
            run = place // 8 * 8
            way.append(("".join(digests[run:place]), "".join(digests[place + 1 : run + 8])))
        places = [place // 8 for place in places]
        digests = [digest("".join(digests[i : i + 8])) for i in range(0, len(digests), 8)]
    return digests[0], ways


def plain_manifest(rows):
    parts = sorted({part for part, *_ in rows}, key=lambda p: (p is not None, (p or "").encode()))
    found, trees = [], []
    for part in parts:
        own = sorted((r for r in rows if r[0] == part), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees.append((own, *tree([r[2] for r in own])))
    root, over = tree([subroot for _, subroot, _ in trees])
    for (own, subroot, ways), above in zip(trees, over, strict=True):
        for (_, number, leaf, given), way in zip(own, ways, strict=True):
            folded = given or leaf
            for left, right in way + above:
                folded = digest(left + folded + right)
            found.append((str(number), leaf, subroot, root, digest("".join(a + b for a, b in way + above)), folded))
    return sorted(found)


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_plain_one(spark, levels):
    sizes = {None: 3, "": 1, "b": 9, "a": 70, "é": 600, **{f"p{i}": 1 for i in range(20)}}
    rows = [(part, i * 7 % 1000, digest(f"{part}{i}"), digest("changed") if i % 3 == 0 else None) for part, n in sizes.items() for i in range(n)]
    rows += [("a", None, digest("nameless"), None), ("a", 7, rows[20][2], None), ("a", 7, rows[20][2], None)]
    frame = spark.createDataFrame([(*r, "clash", 5) for r in rows], SCHEMA)
    found = sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in build_manifest(frame, levels).collect())
    assert found == plain_manifest(rows)


def test_small_manifests(spark):
    frame = spark.createDataFrame([("a", 1, digest("x"), None, "", 0)], SCHEMA)
    alone = build_manifest(frame).first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root == digest("x") and alone.proof_sha256 == digest("")
    assert build_manifest(frame.where("id > 1")).count() == 0


def test_row_digests_tell_values_apart(spark):
    rows = [(1, "ab", None), (1, "a", "b"), (1, None, "ab"), (1, "ab", ""), (1, "é", "-")]
    found = [r[0] for r in spark.createDataFrame(rows, "n int, a string, b string").select(row_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert found == [digest(x) for x in ("1:12:ab-", "1:11:a1:b", "1:1-2:ab", "1:12:ab0:", "1:12:é1:-")]
