"""A Merkle manifest of a table: one digest vouches for every row, and each row has a short proof.

The rows of a group are the leaves of a tree in which every run of three
consecutive nodes becomes their digest; the roots of all groups are the leaves
of one more tree. The manifest stores records from a digest to its children,
bundled by stretches of six levels, so that a tree of a billion rows takes four
steps and no step holds more than 729 nodes at once.

To prove rows, requests descend from the root: at every level the next digit
of a row's rank chooses a child, and the children not chosen join the path.
Reversed, the path leads from the row back to the root.

Rows may repeat; equal rows are leaves of their own. A null group is a group.
A table without rows has no root and gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crashlens.operators.ranking import number_within
from crashlens.session import work_dir

FAN = 3
#: Levels whose records are stored together.
LEVELS = 6
WIDTH = FAN**LEVELS
#: For every level from the row up: the digests before and after the own one.
PROOF = "array<struct<before:array<string>,after:array<string>>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in turn: ``-`` for null, else length in bytes, colon, value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the row up, left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda s: F.concat(s["before"], s["after"]))), ""), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""

    def up(below: Column, s: Column) -> Column:
        return F.sha2(F.concat(F.array_join(s["before"], ""), below, F.array_join(s["after"], "")), 256)

    return F.aggregate(proof, digest, up)


def _hash_up(nodes: list[str], levels: int) -> tuple[str, dict[str, list[str]]]:
    """The digest over ``nodes`` after so many levels, and the children of every digest on the way."""
    records = {}
    for _ in range(levels):
        runs = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(nodes, runs))
    return nodes[0], records


def _descend(top: str, records: dict[str, list[str]], place: int, levels: int) -> tuple[str, list[dict]]:
    """The node at ``place`` below ``top``, and the children not chosen on the way, lowest level first."""
    path = []
    for level in reversed(range(levels)):
        digit, children = place // FAN**level % FAN, records[top]
        path.append({"before": children[:digit], "after": children[digit + 1 :]})
        top = children[digit]
    return top, path[::-1]


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = batch.to_pydict()
        made = [_hash_up(nodes, levels) for nodes, levels in zip(columns["nodes"], columns["levels"])]
        records = pa.array([list(r.items()) for _, r in made], pa.map_(pa.string(), pa.list_(pa.string())))
        kept = [batch.column(c) for c in ("tree", "place", "levels")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(map(len, columns["nodes"]), pa.int32()), pa.array([t for t, _ in made]), records], names=["tree", "place", "levels", "size", "digest", "records"])


def _build(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Store the records of all trees over ``leaves`` (tree, place from 0, digest), a table per stretch of levels.

    The last table has one row per tree, its root.
    """
    spark = leaves.sparkSession
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("left"))
    stored, left = [], sizes.agg(F.max("left")).first()[0] or 0
    nodes = leaves
    while not stored or left > 1:
        steps = sum((F.col("left") > FAN**k).cast("int") for k in range(LEVELS))
        bundles = nodes.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place")).agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("nodes"))
        table = bundles.join(sizes, "tree").select("tree", "place", "nodes", steps.alias("levels"))
        path = f"{folder}/{len(stored)}"
        table.mapInArrow(_store, "tree string, place bigint, levels int, size int, digest string, records map<string,array<string>>").write.parquet(path)
        stored.append(spark.read.parquet(path))
        nodes, left = stored[-1], -(-left // WIDTH)
        sizes = sizes.withColumn("left", F.ceil(F.col("left") / WIDTH))
    return stored


def _prove(leaves: DataFrame, stored: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``leaves`` with column ``proof`` and the columns of ``roots`` (tree, digest, proof and others)."""
    about = [f for f in roots.schema.fields if f.name not in ("tree", "digest", "proof")]
    carried = [f.name for f in about]
    at = roots.withColumn("place", F.lit(0).cast("bigint"))
    for level in reversed(range(len(stored))):
        # Equal digests have equal children: each is looked up once.
        found = at.join(stored[level].dropDuplicates(["digest"]).select("digest", "levels", "size", "records"), "digest")
        if level:
            wanted, own = found.withColumn("rows", F.sequence(F.lit(0), F.col("size") - 1)), StructType()
        else:
            own = StructType([f for f in leaves.schema.fields if f.name not in ("tree", "place")])
            row = F.struct((F.col("place") % WIDTH).cast("int").alias("place"), F.struct(*own.names).alias("row"))
            requests = leaves.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place")).agg(F.collect_list(row).alias("rows"))
            wanted = found.join(requests, ["tree", "place"])
        out = StructType.fromDDL(f"tree string, place bigint, digest string, proof {PROOF}")
        for f in about:
            out.add(f)
        if not level:
            out.add("row", own)
        kinds = [to_arrow_type(f.dataType) for f in out.fields]

        def open_bundles(batches: Iterator[pa.RecordBatch], names=tuple(out.names), kinds=tuple(kinds), carried=tuple(carried)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    b = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "records"}
                    records = dict(batch.column("records")[i].as_py())
                    rows = [r if isinstance(r, dict) else {"place": r} for r in b["rows"]]
                    lower = [_descend(b["digest"], records, r["place"], b["levels"]) for r in rows]
                    columns = {
                        "tree": [b["tree"]] * len(rows),
                        "place": [b["place"] * WIDTH + r["place"] for r in rows],
                        "digest": [d for d, _ in lower],
                        "proof": [path + b["proof"] for _, path in lower],
                        "row": [r.get("row") for r in rows],
                    } | {c: [b[c]] * len(rows) for c in carried}
                    yield pa.RecordBatch.from_arrays([pa.array(columns[n], k) for n, k in zip(names, kinds)], names=list(names))

        at = wanted.select("tree", "place", "digest", "proof", *carried, "levels", "rows", "records").mapInArrow(open_bundles, out)
    return at.select("row.*", "proof", *carried)


def prove_rows(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Build the manifest of ``rows`` and prove each of them.

    Leaves are the values of column ``digest``, by ``group`` in the order of
    column ``order`` (nulls first, ties by digest). Returns the given columns with
    ``subroot`` (the group's root), ``root`` and ``proof``; given columns of
    these names are replaced.
    """
    folder = work_dir(rows.sparkSession, "manifest")
    payload = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]).alias("payload")
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    keyed = rows.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(digest).alias("digest"), payload)
    keyed.write.parquet(f"{folder}/rows")
    keyed = rows.sparkSession.read.parquet(f"{folder}/rows")
    placed = number_within(keyed, "tree", ["rank", "digest"], "place", kind="bigint").withColumn("place", F.col("place") - 1)
    placed.drop("rank").write.parquet(f"{folder}/leaves")
    leaves = rows.sparkSession.read.parquet(f"{folder}/leaves")
    trees = _build(leaves.select("tree", "place", "digest"), f"{folder}/groups")

    subroots = trees[-1].select(F.lit("all").alias("forest"), F.col("tree").alias("group"), "digest")
    tops = number_within(subroots, "forest", ["group"], "place", kind="bigint").select(F.col("forest").alias("tree"), F.col("place") - 1, "digest", "group")
    tops = tops.toDF("tree", "place", "digest", "group").checkpoint()
    forest = _build(tops.select("tree", "place", "digest"), f"{folder}/all")
    start = forest[-1].select("tree", "digest", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    roots = _prove(tops, forest, start).select(F.col("group").alias("tree"), "digest", "proof", "root", F.col("digest").alias("subroot"))
    return _prove(leaves, trees, roots).select("payload.*", "subroot", "root", "proof")
