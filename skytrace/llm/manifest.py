"""A Merkle manifest: one root digest for a dataset, and for every record a proof that it belongs to it.

The records of each group form a tree of their own over their digests, in the
order of a key. Every ``ARITY`` neighbouring nodes, or fewer at the end of a
level, are hashed into one node above them, until one is left. A further tree
over the groups' roots gives the root of the dataset. So a group can be checked,
replaced or shipped alone.

The proof of a record lists the digests beside its way to the root. Walking up
one level at a time would take as many joins as the tree has levels. Instead
every inner node starts with the digests beside it and a pointer to its parent.
Joining the nodes with themselves appends the parent's digests and takes over the
parent's pointer, which doubles the distance each time. The records of one run
share everything above them, so they travel as one row and join last.

All digests are kept as 32 bytes and hashed as lowercase hex text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import numbered, stored

ARITY = 8
#: The tree over the roots of the groups' trees, which are numbered from 0.
TOP = -1
#: Most copies of a node that many others point to, so that no task gets all of those.
COPIES = 1024
_JOB = "manifest"
_STEPS = "array<struct<before:binary,after:binary>>"
_PATHS = f"tree long, level int, place long, up struct<tree:long,level:int,place:long>, steps {_STEPS}, group_root binary"


def record_digest(*values: Column) -> Column:
    """Digest of a record's values: each one's UTF-8 byte count, a colon and the value as text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _hashed(digests: Column) -> Column:
    """One digest for the concatenated ``digests``."""
    return F.unhex(F.sha2(hex_text(digests), 256))


def beside(proof: Column) -> Column:
    """All digests of a proof, from the record's level up to the root, in one binary value."""
    return F.aggregate(proof, F.lit(b""), lambda all_, step: F.concat(all_, step["before"], step["after"]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a record's digest and its proof; the dataset's root only if the record is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: _hashed(F.concat(step["before"], node, step["after"])))


def _node(tree: Column, level: Column | int, place: Column) -> Column:
    level = level if isinstance(level, Column) else F.lit(level)
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of one level in runs of ``ARITY``, with the node above each; trees of one node are complete."""
    run = F.floor(F.col("place") / ARITY).alias("run")
    member = F.struct("place", "digest", "record")
    runs = nodes.where("nodes > 1").groupBy("tree", "nodes", run).agg(F.sort_array(F.collect_list(member)).alias("members"))
    digests = F.aggregate("members", F.lit(b""), lambda all_, m: F.concat(all_, m["digest"]))
    above = F.ceil(F.col("nodes") / ARITY)
    complete = (above == 1) & (F.col("tree") != TOP)
    up = F.when(complete, _node(F.lit(TOP), 0, F.col("tree"))).otherwise(_node(F.col("tree"), level + 1, F.col("run")))
    return runs.withColumns({"digests": digests, "nodes": above, "level": F.lit(level), "up": up})


def _above(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes above the given runs, as the next level of ``nodes``."""
    nothing = F.lit(None).cast(nodes.schema["record"].dataType)
    return runs.select("tree", "nodes", F.col("run").alias("place"), _hashed(F.col("digests")).alias("digest"), nothing.alias("record"))


def _members(runs: DataFrame) -> DataFrame:
    """Every member of the given runs with ``steps``, a list of the one step to the node above."""
    at = (F.col("place") % ARITY * 32).cast("int")
    step = F.struct(F.substring("digests", F.lit(1), at).alias("before"), F.substring("digests", at + 33, F.lit(32 * ARITY)).alias("after"))
    rest = [c for c in runs.columns if c not in ("members", "place")]
    return runs.select(*rest, F.inline("members")).withColumn("steps", F.array(step))


def _climbed(paths: DataFrame, distance: int) -> DataFrame:
    """``paths`` with every node's pointer twice as far up; all have climbed ``distance`` levels or reached the root.

    A node that many others point to is copied, and each of those meets one of the copies.
    """
    copies = min(ARITY ** max(distance - 2, 0), COPIES)
    targets = paths.where((F.col("tree") == TOP) | (F.col("level") > distance)).select(
        _node(F.col("tree"), F.col("level"), F.col("place")).alias("node"),
        F.col("up").alias("next_up"),
        F.col("steps").alias("next_steps"),
        F.col("group_root").alias("next_root"),
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
    )
    going = paths.withColumn("copy_wanted", F.pmod(F.col("place"), F.lit(copies)).cast("int"))
    met = going.join(targets, (F.col("up") == F.col("node")) & (F.col("copy_wanted") == F.col("copy")), "left")
    return met.select(
        "tree",
        "level",
        "place",
        F.col("next_up").alias("up"),
        F.concat("steps", F.coalesce("next_steps", F.array().cast(_STEPS))).alias("steps"),
        F.coalesce("group_root", "next_root").alias("group_root"),
    )


def prove(records: DataFrame, group: Column, key: Column, leaf: Column, keep: Sequence[Column]) -> DataFrame:
    """The columns ``keep`` of every record, with ``leaf, group_root, root`` and ``proof``.

    ``leaf`` is the digest of a record, usually a :func:`record_digest`. The
    groups stand in the order of ``group`` (text by its bytes, null first) and
    the records of a group in the order of ``key``, equal keys in that of their
    digests. Repeated records are leaves of their own. A single record is its
    own root and has an empty proof. An empty table gives no rows.

    ``proof`` lists for each level the digests before and after the record's own
    way; :func:`folded` checks a record against it.
    """
    spark = records.sparkSession
    columns = [group.alias("group"), key.alias("key"), leaf.alias("digest"), F.struct(*keep).alias("record")]
    leaves = numbered(stored(records.select(*columns), _JOB), ["group", "key", "digest"], _JOB)
    groups = leaves.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("nodes"))
    groups = stored(numbered(groups, ["first"], _JOB).withColumnRenamed("number", "tree"), _JOB)
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("nodes"), F.lit(0))).first()
    named = groups.withColumnRenamed("group", "name")
    level = leaves.join(named, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", "nodes", (F.col("number") - F.col("first")).alias("place"), "digest", "record"
    )

    def climb(level: DataFrame, nodes: int) -> tuple[list[DataFrame], list[DataFrame]]:
        """The runs of all levels from ``level`` up, and the nodes of each level, of which there are ``nodes`` at most."""
        runs, levels = [], [level]
        while nodes > 1:
            runs.append(stored(_runs(levels[-1], len(runs)), _JOB))
            levels.append(_above(runs[-1], level))
            nodes = -(-nodes // ARITY)
        return runs, levels

    runs, levels = climb(level, largest)
    roots = stored(reduce(DataFrame.unionByName, [nodes.where("nodes = 1") for nodes in levels]), _JOB)
    top = roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("nodes"), F.col("tree").alias("place"), "digest", "record")
    top_runs, top_levels = climb(top, n_groups)
    root = F.lit(None).cast("binary") if n_groups == 0 else F.lit(bytes(top_levels[-1].first()["digest"]))

    group_root = F.when((F.col("tree") == TOP) & (F.col("level") == 0), F.col("digest")).alias("group_root")
    inner = [_members(run).select("tree", "level", "place", "up", "steps", group_root) for run in [*runs[1:], *top_runs]]
    paths = reduce(DataFrame.unionByName, inner, spark.createDataFrame([], _PATHS))
    distance = 1
    while distance < len(runs) + len(top_runs):
        paths = _climbed(stored(paths, _JOB), distance)
        distance *= 2
    paths = paths.select(_node(F.col("tree"), F.col("level"), F.col("place")).alias("node"), F.col("steps").alias("further"), "group_root")

    alone = roots.where("record is not null").select(
        _node(F.lit(TOP), 0, F.col("tree")).alias("up"),
        F.lit(b"").alias("digests"),
        F.array(F.struct(F.lit(0).cast("long").alias("place"), "digest", "record")).alias("members"),
    )
    starts = reduce(DataFrame.unionByName, [run.select("up", "digests", "members") for run in runs[:1]], alone)
    reached = starts.join(paths, F.col("up") == F.col("node"), "left").drop("up", "node")
    own = F.when(F.length("digests") > 0, F.col("steps")).otherwise(F.array().cast(_STEPS))
    return _members(reached).select(
        "record.*",
        F.col("digest").alias("leaf"),
        F.coalesce("group_root", root).alias("group_root"),
        root.alias("root"),
        F.concat(own, F.coalesce("further", F.array().cast(_STEPS))).alias("proof"),
    )
