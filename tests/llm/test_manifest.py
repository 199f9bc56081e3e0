"""The manifest against a tree built row by row. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from crashlens.llm.merkle import fold, proof_digest, prove_rows, row_digest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The root of a list of digests, and for each leaf the digests beside its path, from the leaf up."""
    nodes, places, beside = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, p in enumerate(places):
            beside[i] += [nodes[j] for j in range(p // 3 * 3, min(p // 3 * 3 + 3, len(nodes))) if j != p]
        nodes = [_sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        places = [p // 3 for p in places]
    return nodes[0], beside


def test_proofs_equal_a_plain_tree(spark):
    texts = [None, "", "é\n" * 50, "word", "x" * 100_000]
    # One group holds most rows, more than one bundle of levels; others have one row, or a null name.
    rows = [(i, "big" if i % 25 else [None, "", "one"][i % 3] if i % 50 else f"own{i}", texts[i % 5]) for i in range(2300)]
    rows += [(None, None, None), (None, None, None), (7, "one", "again"), (7, "one", "again")]
    df = spark.createDataFrame(rows, "id long, source string, text string")
    leaves = df.withColumn("leaf", row_digest(F.col("id"), F.col("source"), F.col("text"))).withColumn("root", F.lit("clash"))
    proven = prove_rows(leaves, group="source", order="id", digest="leaf")
    got = proven.select("id", "source", "text", "leaf", "subroot", "root", proof_digest(F.col("proof")), fold(F.col("leaf"), F.col("proof")), fold(F.lit("other"), F.col("proof"))).collect()

    def leaf(row):
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([d for _, d in sorted(groups[g])]) for g in names}
    root, above = _tree([trees[g][0] for g in names])
    expected = []
    for g, upper in zip(names, above):
        for (_, digest), lower in zip(sorted(groups[g]), trees[g][1]):
            expected.append((digest, trees[g][0], root, _sha("".join(lower + upper)), root))
    assert all(r.leaf == leaf((r.id, r.source, r.text)) and r[8] != root for r in got)
    assert sorted(tuple(r[3:8]) for r in got) == sorted(expected)


def test_few_rows(spark):
    df = spark.createDataFrame([(1, "a", "only")], "id long, source string, leaf string")
    (row,) = prove_rows(df, group="source", order="id", digest="leaf").collect()
    assert (row.subroot, row.root, row.proof) == ("only", "only", [])
    assert prove_rows(df.limit(0), group="source", order="id", digest="leaf").count() == 0
