import hashlib

from pyspark.sql import functions as F

from regstar.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over ``nodes``, and for each the digests beside its way up."""
    ways = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                step = ("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i))
                for at in below[i]:
                    ways[at].append(step)
        below = [[at for i in run for at in below[i]] for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], ways


def expected(rows):
    by_group = {}
    for i, group, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        by_group.setdefault(group, []).append((i, leaf(i, group, text)))
    names = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([digest for _, digest in by_group[g]]) for g in names]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted(
        (str(i), digest, subroot, root, [*way, *top])
        for name, (subroot, ways), top in zip(names, trees, tops) for (i, digest), way in zip(by_group[name], ways)
    )


def found(frame, rows):
    made = merkle.manifest(frame, "id", "kind", ["id", "kind", "text"])
    return sorted((str(r.id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in made.collect())


def test_trees_equal_those_built_in_plain_python(spark):
    # One to 273 leaves a group: no level, one, two and three; a last run of one node.
    sizes = {"a": 1, "b": 2, "Õ": 16, "c": 17, None: 33, "": 273}
    rows = [(i, group, f"text {i} õ" if i % 7 else None) for group, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "id long, kind string, text string").repartition(5)
    assert found(frame, rows) == expected(rows)


def test_many_groups_share_runs_of_the_last_tree(spark):
    rows = [(i, f"g{i % 40:02}", "x") for i in range(60)]
    assert found(spark.createDataFrame(rows, "id long, kind string, text string"), rows) == expected(rows)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(None, "a", "x"), (1, "a", "x"), (1, "a", "x"), (1, "a", None), (2, "a", ""), (3, "a", "long " * 200_000)]
    frame = spark.createDataFrame(rows, "id long, kind string, text string")
    clashing = frame.withColumns({c: F.lit("other") for c in ("tree", "place", "size", "digest", "leaf", "position", "root")})
    assert found(clashing, rows) == expected(rows)


def test_an_empty_table_has_no_leaves(spark):
    assert found(spark.createDataFrame([], "id long, kind string, text string"), []) == []


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, "a" if i % 3 else "b", f"Text {i}") for i in range(50)]
    frame = spark.createDataFrame(rows, "id long, kind string, text string")
    changed = frame.withColumn("now", merkle.leaf_digest("id", "kind", F.when(F.col("id") == 7, "text 7").otherwise(F.col("text"))))
    proofs = merkle.manifest(changed, "id", "kind", ["id", "kind", "text"], carried=["now"])
    failing = proofs.filter(merkle.folded_root(F.col("now"), F.col("path")) != F.col("root"))
    assert [r.id for r in failing.collect()] == [7]
