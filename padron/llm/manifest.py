"""A content-addressed manifest of a dataset: one digest for all rows, and a short proof for each of them.

Rows are the leaves of one hash tree for each group (a language, say); the groups' roots are the leaves of one more
tree, whose root names the whole dataset.  In a tree, every ``FAN_IN`` consecutive nodes become one node, the digest
of their digests, until one remains.

The trees are stored as records that lead from a digest to what lies below it.  A record covers ``SEGMENT_LEVELS``
levels, so a tree of millions of leaves is three records deep, and the size of a record has a fixed bound.  Requests
for leaves descend from the root: the leading digits of a leaf's rank select a child in the record at hand, the
children passed over are collected, and the selected child's digest finds the next record.  Requests for leaves below
one node travel as one until they part, so the root is no hot key.  The segments collected on the way, turned round,
are the proof from leaf to root.

Defined results: a NULL field and an empty one give different leaves; a NULL group is a group of its own and comes
first.  Rows are ranked by doc_id (NULL first) and then by digest; equal rows are leaves of their own.  An empty table
has no root and gives an empty result.  Only the columns in ``FIELDS`` are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.ids import with_consecutive_ids
from padron.session import run_folder, written

FAN_IN, SEGMENT_LEVELS = 2, 8
SEGMENT = FAN_IN ** SEGMENT_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before: string, after: string>>"


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its number of bytes, ``:`` and its text, or ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parents(children: Column) -> Column:
    """The next level: one digest for every ``FAN_IN`` consecutive ones."""
    runs = F.sequence(F.lit(0), F.floor((F.size(children) - 1) / FAN_IN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(children, i * FAN_IN + 1, FAN_IN), ""), 256))


def build_trees(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees over ``leaves`` (tree, rank from 0, digest, nodes: how many the tree has).

    Returns the records, one table for each tier from the leaves up, and the roots (tree, digest, tier of the root's
    record).  A record has ``digest`` and ``levels``, the digests from its lowest level up to itself.
    """
    tiers, roots, nodes = [], [], leaves
    while True:
        segments = (nodes.groupBy("tree", "nodes", F.expr(f"rank div {SEGMENT}").alias("segment"))
                    .agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("level_0"))
                    .withColumn("level_0", F.col("level_0.digest")))
        for i in range(SEGMENT_LEVELS):
            segments = (segments.withColumn(f"level_{i + 1}", F.when(F.col("nodes") > 1, _parents(F.col(f"level_{i}"))))
                        .withColumn("nodes", F.expr(f"(nodes + {FAN_IN - 1}) div {FAN_IN}")))
        levels = F.array_compact(F.array(*[F.col(f"level_{i}") for i in range(SEGMENT_LEVELS + 1)]))
        tier = written(segments.select("tree", "segment", "nodes", levels.alias("levels"))
                       .withColumn("digest", F.element_at(F.element_at("levels", -1), 1)),
                       f"{folder}/tier-{len(tiers)}")
        roots.append(tier.where("nodes = 1").select("tree", "digest", F.lit(len(tiers)).alias("tier")))
        tiers.append(tier)
        nodes = tier.where("nodes > 1").select("tree", F.col("segment").alias("rank"), "digest", "nodes")
        if nodes.isEmpty():
            return tiers, reduce(DataFrame.unionByName, roots)


def _passed_over(levels: Column, place: Column) -> Column:
    """What a request for the ``place``-th lowest node of a record passes over, from the lowest level up."""
    def step(level: Column, i: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FAN_IN), i)).cast("int")
        first = at - at % FAN_IN
        return F.struct(F.array_join(F.slice(level, first + 1, at - first), "").alias("before"),
                        F.array_join(F.slice(level, at + 2, first + FAN_IN - 1 - at), "").alias("after"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def descend(requests: DataFrame, roots: DataFrame, tiers: list[DataFrame]) -> DataFrame:
    """``requests`` (tree, rank and any others) with ``top`` of their tree and ``steps``, their proof from leaf to root.

    ``roots`` has tree, digest, tier, ``top`` (anything to hand down) and ``steps``, which continue every proof.  Each
    step has the digests before and after the selected node among its siblings, joined.
    """
    selected = None
    for number in reversed(range(len(tiers))):
        start = roots.where(F.col("tier") == number).select("tree", F.lit(0).cast("long").alias("segment"), "digest",
                                                            "top", "steps")
        records = tiers[number].groupBy("digest").agg(F.first("levels").alias("levels"))
        found = (start if selected is None else selected.unionByName(start)).join(records, "digest")
        if number == 0:
            found = found.select("tree", "segment", "levels", "top", F.col("steps").alias("above"))
            return (requests.withColumn("segment", F.expr(f"rank div {SEGMENT}")).join(found, ["tree", "segment"])
                    .withColumn("steps", F.concat(_passed_over(F.col("levels"), F.col("rank") % SEGMENT), "above"))
                    .drop("segment", "levels", "above"))
        selected = (found.select("*", F.posexplode(F.element_at("levels", 1)).alias("place", "child"))
                    .select("tree", (F.col("segment") * SEGMENT + F.col("place")).alias("segment"),
                            F.col("child").alias("digest"), "top",
                            F.concat(_passed_over(F.col("levels"), F.col("place")), "steps").alias("steps")))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """Digest of all digests of a proof, from leaf to root and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def prove_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (group, doc_id, leaf and any others) with ``subroot``, ``root`` and ``steps``, their proof.

    ``fold(leaf, steps)`` is the root for every row that is what it was.
    """
    folder = run_folder(rows.sparkSession, "manifest")
    numbered = with_consecutive_ids(rows, ["group", "doc_id", "leaf"], "_number")
    # A tree is named by the number of its first leaf, so trees are in the order of their groups.
    groups = written(numbered.groupBy(F.col("group").alias("_group"))
                     .agg(F.min("_number").alias("tree"), F.count("*").alias("nodes")), f"{folder}/groups")
    leaves = (numbered.join(groups, numbered["group"].eqNullSafe(groups["_group"]))
              .withColumn("rank", F.col("_number") - F.col("tree")).drop("_group", "_number"))
    tiers, subroots = build_trees(leaves.select("tree", "rank", F.col("leaf").alias("digest"), "nodes"),
                                  f"{folder}/groups-trees")

    ranked = with_consecutive_ids(subroots.withColumnRenamed("tree", "subtree"), ["subtree"], "rank", 0)
    ranked = ranked.withColumns({"tree": F.lit(0).cast("long"), "nodes": F.lit(groups.count()).cast("long")})
    top_tiers, top = build_trees(ranked.select("tree", "rank", "digest", "nodes"), f"{folder}/top-tree")
    top = top.withColumns({"top": F.col("digest"), "steps": F.array().cast(_STEPS)})
    roots = descend(ranked.withColumnRenamed("tier", "subtier"), top, top_tiers).select(
        F.col("subtree").alias("tree"), "digest", F.col("subtier").alias("tier"),
        F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "steps")
    roots = written(roots, f"{folder}/roots")
    return (descend(leaves, roots, tiers).withColumns({"subroot": F.col("top.subroot"), "root": F.col("top.root")})
            .drop("top", "tree", "rank", "nodes"))


def verify_documents(docs: DataFrame, present: dict[str, str] | None = None) -> DataFrame:
    """Each document's place in the manifest of ``docs``, and whether it is still what the manifest says.

    ``present`` names the columns that hold a field's value of today, for fields that may have changed since.  Returns
    doc_id, leaf, subroot (of its language), root, ``steps`` (the proof), folded_root (where the values of today and
    the proof lead) and verified.
    """
    present = present or {}
    changed = reduce(Column.__or__, [~F.col(f).eqNullSafe(F.col(c)) for f, c in present.items()], F.lit(False))
    now = row_digest([F.col(present.get(f, f)) for f in FIELDS])
    rows = (docs.withColumns({"_leaf": row_digest([F.col(f) for f in FIELDS]), "_now": F.when(changed, now)})
            .select(F.col("lang").alias("group"), "doc_id", F.col("_leaf").alias("leaf"),
                    F.coalesce("_now", "_leaf").alias("now")))
    return (prove_rows(rows).withColumn("folded_root", fold(F.col("now"), F.col("steps")))
            .select("doc_id", "leaf", "subroot", "root", "steps", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
