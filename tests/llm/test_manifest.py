import hashlib

import pytest
from pyspark.sql import functions as F

from skytrace.llm import manifest

SCHEMA = "doc_id long, text string, lang string, leaf string, proof string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + arity])) for i in range(0, len(levels[-1]), arity)])
    return levels


def proof_of(levels: list[list[str]], at: int, arity: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        run = at // arity * arity
        steps.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + arity])))
        at //= arity
    return steps


def expected(rows: list[tuple], arity: int) -> list[tuple]:
    """``doc_id, leaf, group_root, root, proof`` of every row by a plain walk through all trees."""
    groups: dict = {}
    for doc_id, text, lang in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf_of(doc_id, text), doc_id))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [levels_of([row[2] for row in sorted(groups[name], key=lambda row: row[:3])], arity) for name in names]
    top = levels_of([tree[-1][0] for tree in trees], arity)
    found = []
    for number, (name, tree) in enumerate(zip(names, trees)):
        for at, row in enumerate(sorted(groups[name], key=lambda row: row[:3])):
            steps = proof_of(tree, at, arity) + proof_of(top, number, arity)
            found.append((row[3], row[2], tree[-1][0], top[-1][0], steps))
    return sorted(found, key=str)


def prove(spark, rows):
    docs = spark.createDataFrame([(*row, "clashing", "clashing") for row in rows], SCHEMA)
    leaf = manifest.record_digest(F.col("doc_id"), F.col("text"))
    return manifest.prove(docs, F.col("lang"), F.col("doc_id"), leaf, [F.col("doc_id"), F.col("text").alias("kept")])


def found(proved) -> list[tuple]:
    text = lambda value: bytes(value).hex()
    steps = lambda proof: [(text(step["before"]), text(step["after"])) for step in proof]
    return sorted([(r["doc_id"], text(r["leaf"]), text(r["group_root"]), text(r["root"]), steps(r["proof"])) for r in proved.collect()], key=str)


@pytest.mark.parametrize(
    "rows",
    [
        [(1, "only", "en")],
        [(1, "a", "en"), (2, "b", "fr")],
        [(n, f"text {n}", "en") for n in range(9)],
        [(n % 50, None if n % 7 == 0 else "ä" * (n % 5), [None, "", "de", "en", "ü"][n % 5]) for n in range(90)] + [(None, None, "single"), (3, "x", "z")],
    ],
)
def test_matches_a_plain_walk(spark, rows):
    assert found(prove(spark, rows)) == expected(rows, manifest.ARITY)


def test_deep_trees_with_copied_targets(spark, monkeypatch):
    monkeypatch.setattr(manifest, "ARITY", 2)
    monkeypatch.setattr(manifest, "COPIES", 3)
    rows = [(n, f"text {n}", "en" if n % 3 else f"lang {n % 9}") for n in range(150)]
    assert found(prove(spark, rows)) == expected(rows, 2)


def test_a_changed_record_does_not_fold_to_the_root(spark):
    proved = prove(spark, [(n, f"text {n}", "en") for n in range(20)])
    other = manifest.record_digest(F.col("doc_id"), F.when(F.col("doc_id") == 7, F.lit("forged")).otherwise(F.col("kept")))
    bad = proved.where(manifest.folded(other, F.col("proof")) != F.col("root"))
    assert [row["doc_id"] for row in bad.collect()] == [7]


def test_an_empty_table_has_no_proofs(spark):
    assert prove(spark, []).count() == 0
