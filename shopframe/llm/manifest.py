"""A Merkle manifest of a table: one root digest, and a proof for every row.

Rows are leaves of one tree per group, in the order of their ids; the roots of
the groups' trees are the leaves of a top tree. A node is the digest of up to
``FANOUT`` children, so any change of a row changes the root.

Proofs are made by multiproof. Leaves that lie side by side form a part. Each
part works out which nodes it lacks, the least set for all its leaves together,
fetches these once, derives the nodes that its leaves share, and expands the
proof of each leaf from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.staging import stage

#: Children of a node, and leaves of a part.
FANOUT, PART_LEAVES = 8, 4096
#: The number of the top tree. Groups are numbered from 0 in their order, which is also their place in the top tree.
TOP = -1

_NODE = ["tree", "level", "place", "size", "digest"]
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each led by its length in bytes, so that no two different rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf of this digest leads to by its proof."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def _ranked(rows: DataFrame, order: list[str], job: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in ``order``; no task sees more than its share of them."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stage(dealt.withColumn("at", F.monotonically_increasing_id()), job)
    partition, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = dealt.groupBy(partition.alias("partition")).agg(F.count("*").alias("rows"))  # one row per partition
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("partition", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return dealt.join(F.broadcast(starts), partition == starts["partition"]).select(*rows.columns, (F.col("start") + row).alias("rank"))


def _grow(leaves: DataFrame) -> DataFrame:
    """The nodes of all levels above and including ``leaves``; ``size`` counts the nodes of a tree's level."""
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        runs = (
            levels[-1]
            .where("size > 1")
            .groupBy(
                "tree",
                (F.col("level") + 1).alias("level"),
                F.expr(f"place div {FANOUT}").alias("place"),
                F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
            )
        )
        levels.append(stage(runs.agg(F.sha2(F.array_join(children, ""), 256).alias("digest")), "manifest-level"))
        most = -(-most // FANOUT)
    return reduce(DataFrame.union, levels)


def _runs(places: Iterable[int], size: int) -> Iterator[tuple[int, range]]:
    """The parents of the nodes at ``places``, each with the places of all its children."""
    for parent in {place // FANOUT for place in places}:
        yield parent, range(parent * FANOUT, min(parent * FANOUT + FANOUT, size))


def missing_nodes(leaves: dict[int, set[int]], sizes: dict[int, int]) -> list[tuple[int, int, int]]:
    """The nodes (tree, level, place) that proofs of these leaves need and that the leaves themselves don't give.

    ``leaves`` holds their places by tree, ``sizes`` the number of all leaves of each tree and of the top tree.
    """
    out = []
    for tree, places in [*leaves.items(), (TOP, set(leaves))]:
        size, level = sizes[tree], 0
        while size > 1:
            runs = dict(_runs(places, size))
            out += [(tree, level, child) for children in runs.values() for child in children if child not in places]
            places, size, level = set(runs), -(-size // FANOUT), level + 1
    return out


def _climb(tree: int, known: dict[int, str], size: int, fetched: dict, steps: dict) -> str:
    """The root of a tree from some of its leaves and the fetched nodes; ``steps`` gets the siblings of each known node."""
    level = 0
    while size > 1:
        above = {}
        for parent, children in _runs(known, size):
            digests = [known[c] if c in known else fetched[tree, level, c] for c in children]
            for k, child in enumerate(children):
                if child in known:
                    steps[tree, level, child] = {"left": "".join(digests[:k]), "right": "".join(digests[k + 1 :])}
            above[parent] = sha256("".join(digests).encode()).hexdigest()
        known, size, level = above, -(-size // FANOUT), level + 1
    return known[0]


def _path(steps: dict, tree: int, place: int) -> Iterator[dict]:
    """The steps from a leaf to the root of its tree."""
    level = 0
    while (step := steps.get((tree, level, place))) is not None:
        yield step
        place, level = place // FANOUT, level + 1


@dataclass
class Manifest:
    """The leaves (``id``, ``kept``, ``digest`` and their place), all nodes, the number of trees and the root of the whole table."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None

    def proofs(self) -> DataFrame:
        """``id``, ``kept``, ``digest``, ``subroot`` (its group's root) and ``proof`` of every row.

        A proof lists, from the leaf to the root of all, the digests to the left and to the right of the row's node.
        """
        trees = self.trees

        def lacking(part: pa.Table) -> pa.Table:
            places, sizes = {}, {TOP: trees}
            for tree, place, size in zip(*(part[c].to_pylist() for c in ("tree", "place", "size")), strict=True):
                places.setdefault(tree, set()).add(place)
                sizes[tree] = size
            rows = [(part["part"][0].as_py(), *node) for node in missing_nodes(places, sizes)]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            return pa.table([pa.array(c, pa.int64()) for c in columns], ["part", "tree", "level", "place"])

        def expand(part: pa.Table, nodes: pa.Table) -> pa.Table:
            fetched = {(n["tree"], n["level"], n["place"]): n["digest"] for n in nodes.to_pylist()}
            known, sizes, steps = {}, {}, {}
            leaves = list(zip(*(part[c].to_pylist() for c in ("tree", "place", "size", "digest")), strict=True))
            for tree, place, size, digest in leaves:
                known.setdefault(tree, {})[place] = digest
                sizes[tree] = size
            roots = {tree: _climb(tree, known[tree], sizes[tree], fetched, steps) for tree in known}
            if roots:
                _climb(TOP, roots, trees, fetched, steps)
            proofs = [[*_path(steps, tree, place), *_path(steps, TOP, tree)] for tree, place, _, _ in leaves]
            subroots = pa.array([roots[leaf[0]] for leaf in leaves], pa.string())
            return pa.table(
                [part["id"], part["kept"], part["digest"], subroots, pa.array(proofs, pa.list_(_STEP))],
                ["id", "kept", "digest", "subroot", "proof"],
            )

        wanted = self.leaves.select("part", "tree", "place", "size").groupBy("part")
        wanted = stage(wanted.applyInArrow(lacking, "part long, tree long, level long, place long"), "manifest-wanted")
        fetched = stage(wanted.join(self.nodes.drop("size"), ["tree", "level", "place"]), "manifest-fetched")
        types = dict(self.leaves.dtypes)
        schema = f"id {types['id']}, kept {types['kept']}, digest string, subroot string, proof array<struct<left:string,right:string>>"
        return self.leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(expand, schema)


def build_manifest(rows: DataFrame, digest: Column, group: Column, id_column: Column, kept: Column | None = None) -> Manifest:
    """The manifest of ``rows`` whose leaves have this ``digest``.

    Leaves are ordered by ``group`` and then by id, nulls first and texts by their bytes; rows equal in both go by
    digest. ``kept`` is carried along to the proofs. Repeated rows are leaves of their own. An
    empty table has no root and no proofs. Only the four expressions are read, so other columns don't matter.
    """
    kept = F.lit(None).cast("string") if kept is None else kept
    leaves = rows.select(group.alias("group"), id_column.alias("id"), digest.alias("digest"), kept.alias("kept"))
    leaves = _ranked(stage(leaves, "manifest-rows"), ["group", "id", "digest"], "manifest-ranked")
    groups = leaves.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    groups = _ranked(groups, ["first"], "manifest-groups").withColumnRenamed("rank", "tree")
    placed = leaves.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        F.expr(f"rank div {PART_LEAVES}").alias("part"), "tree", (F.col("rank") - F.col("first")).alias("place"), "size", "id", "digest", "kept"
    )
    placed = stage(placed, "manifest-leaves")
    nodes = _grow(placed.withColumn("level", F.lit(0)).select("tree", "level", "place", "size", "digest"))
    subroots = nodes.where("size = 1")
    trees = groups.count()
    top = subroots.select(F.lit(TOP).cast("long"), F.lit(0), F.col("tree"), F.lit(trees).cast("long"), "digest").toDF(*_NODE)
    top = _grow(stage(top, "manifest-top"))
    root = top.where("size = 1").first()
    return Manifest(placed, nodes.union(top), trees, root and root["digest"])


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, each checked against the root after the texts of every third document were changed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = row_digest(*fields, F.translate("text", ascii_uppercase, ascii_lowercase))
    leaf = row_digest(*fields, F.col("text"))
    manifest = build_manifest(docs, leaf, F.col("lang"), F.col("doc_id"), kept=F.when(changed, lowered))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    folded = fold(F.coalesce("kept", "digest"), F.col("proof"))
    return (
        manifest.proofs()
        .select(
            F.col("id").alias("doc_id"),
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(manifest.root).alias("root"),
            F.sha2(siblings, 256).alias("proof_sha256"),
            folded.alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
