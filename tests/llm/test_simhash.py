"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from regstar.llm import simhash


def brute(rows, max_bits):
    """Smallest reachable id by comparing every pair of fingerprints."""
    prints = {i: simhash.fingerprint(t.encode() if t is not None else None) for i, t in rows}
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if bin((prints[i] ^ prints[j]) % 2**64).count("1") <= max_bits and least[j] < least[i]:
                    least[i] = least[j]
                    changed = True
    return least


def texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        base = [draw.choice(words) for _ in range(draw.choice([5, 80, 300]))]
        for _ in range(4):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    # Made-up odd texts: null, empty, white space, one word, upper case, non-ASCII.
    rows += [None, "", " \n\t", "one", "ONE", "É é", rows[0], rows[0].upper()]
    order = list(range(len(rows)))
    draw.shuffle(order)
    return list(zip(order, rows))


def test_groups_equal_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == brute(rows, 3)
    assert len(set(found.values())) < len(rows) - 20


def test_pairs_for_every_distance(spark):
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << k for k in draw.sample(range(64), draw.randint(1, 6))) for b in base for _ in range(5)]
    values = [simhash._signed(v) for v in {*base, *near}]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for bits in range(6):
        want = {(a, b) for a in values for b in values if a < b and bin((a ^ b) % 2**64).count("1") <= bits}
        got = [tuple(r) for r in simhash.near_fingerprints(prints, bits).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_index_is_never_broadcast(spark):
    """Its size is underestimated, so a broadcast of it would outgrow the driver's memory."""
    prints = spark.range(1).selectExpr("explode(array(1L, 3L, 1L << 40)) as fingerprint")
    pairs = simhash.near_fingerprints(prints)
    assert {tuple(r) for r in pairs.collect()} == {(1, 3), (1, 1 << 40), (3, 1 << 40)}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_follows_sql_hash(spark):
    """One shingle votes alone, so the fingerprint is its XXH64 with seed 42."""
    row = spark.sql("select xxhash64('a b c') as h").first()
    assert simhash.fingerprint(b"A b\tC") == row.h
    assert simhash.fingerprint(None) == simhash.fingerprint(b"  ") == 0


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    twice = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert simhash.near_duplicates(twice).filter(F.col("component_id") == 1).count() == 3
    assert [r.doc_id for r in simhash.one_per_group(twice).collect()] == [1]


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "of no id"), (None, "of no id"), (3, "quite another text")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row long")
    found = sorted((r.doc_id or 0, r.text) for r in simhash.one_per_group(docs).collect())
    assert found == [(0, "of no id"), (3, "a b c d"), (3, "quite another text")]
