from __future__ import annotations

import random

import xxhash

from skytrace.llm.components import connected_components
from skytrace.llm.simhash import fingerprint, keep_one, near_duplicates


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    prints = [(doc, plain_fingerprint(text)) for doc, text in rows]
    component = {i: i for i in range(len(rows))}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                component[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(prints):
        smallest[root(i)] = min(smallest.get(root(i), doc), doc)
    return sorted((doc, f"{bits:016x}", smallest[root(i)]) for i, (doc, bits) in enumerate(prints))


def varied_texts(seed, n):
    """Made-up texts, many of them copies of each other with a word changed."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(words) for _ in range(rng.choice([3, 40, 400]))] for _ in range(8)]
    texts = []
    for _ in range(n):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = rng.choice(words).upper()
        texts.append(rng.choice([" ", "\n", " \t "]).join(text))
    return texts


def test_fingerprint_of_odd_texts():
    for text in [None, "", " \n\t", "One", "two words", "a b c d", "a b c d e", "é Ü x y z", "x " * 100_000]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_components_match_all_pairs(spark):
    texts = varied_texts(1, 150) + [None, "", "  "]
    ids = random.Random(2).sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == plain_components(rows)


def test_keep_one_keeps_the_smallest_id_and_rows_without_id(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (3, "a b c d e"), (9, "other words are in here"), (None, "a b c d e")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in keep_one(docs).collect()) == [0, 3, 9]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 240)] + [(1, 1), (None, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 240)]}}
