"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Leaves are dealt into trees (one per language, say) and numbered in order. An
aligned block of consecutive nodes keeps each of its levels as one string of
hex digests. Fixed-width substrings of a level are hashed into the next one,
and the substrings beside a node's path are its siblings. The roots of the
blocks are the nodes of the next, smaller step, until every tree has one root;
these roots form the tree of the whole dataset.

Two consecutive nodes have one parent; a last node without a neighbour has a
parent of its own. A tree of one leaf is that leaf. Rows that are equal in all
hashed columns are leaves of their own, side by side. An empty table gives an
empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloader.llm.frames import read_table, saved, sized

#: Rows with their siblings (about 1 KB each) that a join may send to every executor.
BROADCAST_PROOFS = 50_000
#: Levels of one block: 256 nodes, 16 KB of hex digests at the bottom.
HEIGHT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of values as text, each with its length in bytes before it; NULL is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``at``, their place in their tree from 0, NULLs first.

    Rows are sorted into ranges over all tasks, however large one tree is; a
    range learns how many rows of its trees lie before it from their counts."""
    ranged = leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = saved(ranged.withColumn("__row", F.monotonically_increasing_id()), "sorted_leaves")
    ranged = ranged.withColumn("__range", F.shiftright("__row", 33))
    ranges = ranged.groupBy(tree, "__range").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    before = Window.partitionBy(tree).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col(tree).alias("__tree"), F.col("__range").alias("__of"),
        (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
    )
    placed = ranged.join(sized(saved(ranges, "leaf_ranges")), F.col(tree).eqNullSafe(F.col("__tree")) & (F.col("__range") == F.col("__of")))
    return placed.select(*leaves.columns, (F.col("__row") + F.col("__shift")).alias("at"))


def with_proofs(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``nodes`` (``tree``, ``at``, ``digest`` and others) with the ``root`` of
    their tree and their ``siblings`` from the bottom up, '' where a node has none."""
    others = [c for c in nodes.columns if c not in ("tree", "at", "digest")]
    members = F.array_sort(F.collect_list(F.struct("at", "digest", *others)))
    blocks = nodes.groupBy("tree", F.shiftright("at", height).alias("block")).agg(members.alias("members"))
    # A block that is not alone in its tree has all levels, also if its nodes are few.
    # Trees of several blocks are listed apart: no task holds all blocks of a tree.
    tall = nodes.where(F.col("at") == 1 << height).select(F.col("tree").alias("__tree"), F.lit(True).alias("__tall"))
    blocks = blocks.join(sized(saved(tall, "tall_trees")), F.col("tree").eqNullSafe(F.col("__tree")), "left").drop("__tree")
    blocks = blocks.withColumn("steps", F.when(F.col("__tall").isNull(), F.expr("if(size(members) = 1, 0, length(bin(size(members) - 1)))")).otherwise(height))
    blocks = blocks.withColumn("steps", F.slice(F.sequence(F.lit(0), F.lit(height - 1)), F.lit(1), F.col("steps")))
    blocks = blocks.withColumn("levels", F.expr("""
        aggregate(steps, array(array_join(members.digest, '')), (levels, step) -> array_append(levels,
            array_join(transform(sequence(0, (length(levels[step]) - 1) div 128),
                                 i -> sha2(substring(levels[step], 128 * i + 1, 128), 256)), '')))"""))
    fields = ", ".join(f"m.`{c}` as `{c}`" for c in ("at", "digest", *others))
    blocks = blocks.select("tree", "block", F.expr("element_at(levels, -1)").alias("root"), F.expr(f"""
        transform(members, m -> struct({fields}, transform(steps, step ->
            substring(levels[step], 64 * ((shiftright(m.at % {1 << height}, step)) ^ 1) + 1, 64)) as siblings))""").alias("members"))
    blocks = saved(blocks, "manifest_blocks")
    proven = blocks.select("tree", "block", "root", F.inline("members"))
    if blocks.where("block > 0").isEmpty():
        return proven.drop("block")
    above = with_proofs(blocks.select("tree", F.col("block").alias("at"), F.col("root").alias("digest")), height)
    above = above.select(F.col("tree").alias("__tree"), F.col("at").alias("__at"), F.col("root").alias("__root"), F.col("siblings").alias("__above"))
    joined = proven.join(sized(saved(above, "manifest_tops"), BROADCAST_PROOFS), F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("block") == F.col("__at")))
    return joined.select("tree", F.col("__root").alias("root"), "at", "digest", *others, F.concat("siblings", "__above").alias("siblings"))


def manifest(leaves: DataFrame, order: list[str], height: int = HEIGHT) -> DataFrame:
    """Every leaf (``tree``, ``digest`` and others) with the ``subroot`` of its
    tree, the ``root`` of all trees in their order (NULL first), its place
    (``at``, ``tree_at``) and its ``siblings`` in both."""
    proven = saved(with_proofs(numbered(leaves, "tree", order), height).withColumnRenamed("root", "subroot").withColumnRenamed("siblings", "low"), "proven_leaves")
    trees = proven.groupBy("tree").agg(F.first("subroot").alias("digest"))
    # One row per tree.
    trees = trees.select(F.lit(0).alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("at"), "digest", F.col("tree").alias("name"))
    tops = with_proofs(trees, height).select(F.col("name").alias("__tree"), F.col("at").alias("tree_at"), "root", F.col("siblings").alias("high"))
    return proven.join(sized(saved(tops, "manifest_trees"), BROADCAST_PROOFS), F.col("tree").eqNullSafe(F.col("__tree"))).drop("__tree")


def folded(digest: str, place: str, siblings: str) -> Column:
    """The root that a node's ``digest`` leads to with its ``siblings``."""
    return F.expr(f"""
        aggregate({siblings}, struct({digest} as digest, {place} as place), (node, other) -> struct(
            sha2(if(node.place % 2 = 1, concat(other, node.digest), concat(node.digest, other)), 256) as digest,
            node.place div 2 as place), node -> node.digest)""")


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of the documents by language, checked against a second reading
    of each row in which every seventh document has a wrong ``n_chars``."""
    docs = read_table(spark, source_dir, "documents")
    wrong = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    read_again = [F.col(c) + F.when(wrong, 1).otherwise(0) if c == "n_chars" else F.col(c) for c in LEAF_COLUMNS]
    leaves = docs.select(
        F.col("lang").alias("tree"), row_digest([F.col(c) for c in LEAF_COLUMNS]).alias("digest"), "doc_id",
        F.when(wrong, row_digest(read_again)).alias("other"),
    )
    proven = manifest(leaves, ["doc_id", "digest"]).withColumn("found", F.coalesce("other", "digest"))
    proven = proven.withColumn("found", folded("found", "at", "low")).withColumn("folded_root", folded("found", "tree_at", "high"))
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.concat(F.array_join("low", ""), F.array_join("high", "")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
