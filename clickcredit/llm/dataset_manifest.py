"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows become leaf digests, eight neighbours at a time are digested into a
parent until one root per group is left, and the groups' roots form a last
tree of their own. A row's proof is the list of digests beside its path; with
it, anyone who knows the root can check the row without the rest of the data.

Leaves are numbered within their group and the number is written as digits of
base 8. Grouping the digits away one by one, lowest first, nests the children
into their parent struct. Four digits make a block of 4096 leaves, which is one
row; the blocks' roots are the leaves of the next tier, handled in the same
way. Paths come down again by a transform over each nested block and one
explode, so digests above a block are joined to block rows, never to documents.

Odd input: a null value is digested as a mark that no text can equal, so null
and empty text differ. Null groups come first. Rows with equal ids are ordered
by their digests. An empty table gives no proofs. Very long texts are digested
within Spark like any other. Columns that are not named take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.tables import written

FAN_OUT = 8
# Levels nested in one row: 8 ** 4 leaves.
BLOCK_LEVELS = 4
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, `-` for null."""
    texts = [field.cast("string") for field in fields]
    return digest(
        *[
            F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
            for t in texts
        ]
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all digests on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``rank`` within ``tree`` in the order of ``place``, and ``width``, the tree's leaves.

    Rows are dealt to ranges of equal size and written; a leaf's number is its
    number in its range plus the leaves in the ranges before.
    """
    ranges = written(
        leaves.repartitionByRange("tree", "place").withColumn("range", F.spark_partition_id()),
        "leaf-ranges",
    )
    tree = Window.partitionBy("tree")
    sizes = (
        ranges.groupBy("tree", "range")
        .count()
        .withColumn("before", F.sum("count").over(tree.orderBy("range")) - F.col("count"))
        .withColumn("width", F.sum("count").over(tree))
    )
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy("place"))
    return ranges.join(sizes, ["tree", "range"]).select(
        "tree", (F.col("before") + within - 1).alias("rank"), "width", "digest", "row"
    )


def _nested_blocks(nodes: DataFrame) -> DataFrame:
    """One row per tree and block: the block's own number as ``rank``, and its nested ``node``."""
    digits = [f"digit_{level}" for level in range(BLOCK_LEVELS)]
    place = F.col("rank")
    for digit in digits:
        nodes = nodes.withColumn(digit, F.pmod(place, F.lit(FAN_OUT)))
        place = F.floor(place / FAN_OUT)
    keys = ["tree", "block", "width", *digits]
    # All levels of a block are grouped where its rows lie, without further shuffles.
    level = (
        nodes.withColumn("block", place)
        .select(*keys, F.struct("digest", "row").alias("node"))
        .repartition("tree", "block")
    )
    width = F.col("width")
    for digit in digits:
        keys.remove(digit)
        children = F.array_sort(F.collect_list(F.struct(digit, "node")))
        level = level.groupBy(*keys).agg(F.transform(children, lambda c: c["node"]).alias("children"))
        joined = F.sha2(F.array_join(F.transform("children", lambda c: c["digest"]), ""), 256)
        node = F.struct(
            F.when(width > 1, joined).otherwise(F.col("children")[0]["digest"]).alias("digest"),
            (width > 1).alias("digested"),
            "children",
        )
        level = level.select(*keys, node.alias("node"))
        width = F.ceil(width / FAN_OUT)
    return level.select("tree", F.col("block").alias("rank"), width.alias("width"), "node")


def _beside(children: Column, place: Column) -> Column:
    """Digests to the left and right of one child."""

    def text(part: Column) -> Column:
        return F.array_join(F.transform(part, lambda c: c["digest"]), "")

    return F.struct(
        text(F.slice(children, 1, place)).alias("left"),
        text(F.slice(children, place + 2, F.size(children))).alias("right"),
    )


def _leaves_with_paths(node: Column, above: Column) -> Column:
    """Every leaf below a nested node with its path, which continues with ``above``."""
    found = F.array(F.struct(node.alias("node"), above.alias("path")))
    for _ in range(BLOCK_LEVELS):
        found = F.flatten(
            F.transform(
                found,
                lambda at: F.transform(
                    at["node"]["children"],
                    lambda child, place: F.struct(
                        child.alias("node"),
                        F.when(
                            at["node"]["digested"],
                            F.concat(F.array(_beside(at["node"]["children"], place)), at["path"]),
                        )
                        .otherwise(at["path"])
                        .alias("path"),
                    ),
                ),
            )
        )
    return found


def _paths(nodes: DataFrame, above_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node's path: tree, rank, row, path, subroot and root.

    ``above_roots`` takes the trees' roots (tree, digest) and returns tree,
    path, subroot and root for each.
    """
    blocks = written(_nested_blocks(nodes), "manifest-blocks")
    tops = blocks.select("tree", "rank", "width", F.col("node.digest").alias("digest"))
    if tops.where("width > 1").isEmpty():
        above = above_roots(tops).withColumn("rank", F.lit(0).cast("long"))
    else:
        above = _paths(tops.withColumn("row", F.lit(None).cast("string")), above_roots).drop("row")
    return (
        blocks.select("tree", F.col("rank").alias("block"), "node")
        .join(above.withColumnRenamed("rank", "block"), ["tree", "block"])
        .select(
            "tree",
            "block",
            F.posexplode(_leaves_with_paths(F.col("node"), F.col("path"))).alias("place", "leaf"),
            "subroot",
            "root",
        )
        .select(
            "tree",
            (F.col("block") * FAN_OUT**BLOCK_LEVELS + F.col("place")).alias("rank"),
            F.col("leaf.node.digest").alias("digest"),
            F.col("leaf.node.row").alias("row"),
            F.col("leaf.path").alias("path"),
            "subroot",
            "root",
        )
        .drop("digest")
    )


def _root_of_roots(roots: DataFrame) -> DataFrame:
    """Paths from each tree's root to the root of all, in the order of the trees' names."""
    leaves = roots.select(
        F.lit("").alias("tree"),
        F.col("tree").alias("place"),
        "digest",
        F.struct(F.col("tree").alias("name"), F.col("digest").alias("subroot")).alias("row"),
    )

    def top(root: DataFrame) -> DataFrame:
        nothing = F.array().cast(_PATH)
        return root.select("tree", nothing.alias("path"), "digest", F.col("digest").alias("root")).select(
            "tree", "path", F.col("digest").alias("subroot"), "root"
        )

    return _paths(_numbered(leaves), top).select(
        F.col("row.name").alias("tree"), "path", F.col("row.subroot").alias("subroot"), "root"
    )


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """The rows with the proof of each: their columns, path, subroot and root.

    ``leaf`` names the column with each row's digest. Rows form one tree per
    value of ``group``, in ascending ``order``. ``path`` lists the digests
    left and right of the row's path, from the leaf to ``root``;
    :func:`fold` leads from a leaf along it.
    """
    leaves = rows.select(
        # null before any text, which keeps its order
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
        F.struct(F.col(order), F.col(leaf)).alias("place"),
        F.col(leaf).alias("digest"),
        F.struct(*rows.columns).alias("row"),
    )
    proofs = _paths(_numbered(written(leaves, "manifest-leaves")), _root_of_roots)
    return proofs.select(*[F.col("row")[c].alias(c) for c in rows.columns], "path", "subroot", "root")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, checked against a copy in which every third text lost its capitals."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = F.translate("text", capitals, capitals.lower())
    fields = [F.col(name) for name in DOCUMENT_FIELDS]
    leaf = row_digest(fields)
    rows = documents.select(
        "doc_id",
        "lang",
        leaf.alias("leaf"),
        F.when(changed, row_digest([*fields[:-1], lowered])).otherwise(leaf).alias("found_leaf"),
    )
    folded = fold(F.col("found_leaf"), F.col("path"))
    return (
        manifest(rows, "lang", "doc_id", "leaf")
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            path_digest(F.col("path")).alias("proof_sha256"),
            folded.alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
