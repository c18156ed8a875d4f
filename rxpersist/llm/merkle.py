"""A manifest of a dataset as a hash tree, with a proof for every row.

Rows are leaves, in order, of one tree per group (say, language); the groups' roots are the
leaves of a top tree.  A parent is the hash of its children's hashes.  Whoever holds the root
can check any single row with its proof: the hashes of its siblings on the way up.

Each pass takes a whole subtree of ``SLOTS`` places by a slot pivot: conditional aggregates spread
the children of a subtree over as many columns, concatenating columns hashes them level by level, and
leaving out a child's own column gives its siblings.  So a pass shuffles a node once for several
levels, and only an eighth of the nodes go on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.session import scratch_path
from rxpersist.sources.store import publish

FANOUT, LEVELS = 2, 3
SLOTS = FANOUT ** LEVELS
PATH = "array<struct<before: string, after: string>>"


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and the value; NULL is a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def siblings(path: Column) -> Column:
    """The hashes of a path joined, from the leaf's siblings up to the root's children."""
    return F.array_join(F.flatten(F.transform(path, lambda step: F.array(step["before"], step["after"]))), "")


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Number the rows of each tree from 0 in ``order`` (``place``) and add the tree's size (``n``).

    Rows are sorted by ranges, so one tree may hold most of the table.  Only the number of rows per tree
    and range is added up to find where each range starts.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    stored = publish(ranged.withColumn("at", F.monotonically_increasing_id()), scratch_path(rows.sparkSession, "leaves"))
    run = F.shiftright("at", 33).alias("run")
    runs = stored.groupBy(tree, run).agg(F.min("at").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy(tree)
    starts = runs.select(tree, "run", "first", F.sum("held").over(whole).alias("n"),
                         (F.sum("held").over(whole.orderBy("run")) - F.col("held")).alias("start"))
    return stored.withColumn("run", run).join(starts, [tree, "run"]).withColumn(
        "place", F.col("start") + F.col("at") - F.col("first")).drop("at", "run", "first", "start")


def _levels(n: Column) -> Column:
    """Levels above the leaves of a tree of ``n``: how many powers of the fan-out are below ``n``."""
    powers = F.array(*[F.lit(FANOUT ** i) for i in range(63) if FANOUT ** i < 1 << 62])
    return F.size(F.filter(powers, lambda p: p < n))


def _subtrees(nodes: DataFrame, below: int) -> DataFrame:
    """One row per subtree of ``nodes`` (``tree``, ``n``, ``place``, ``item`` with its ``hash``): children in columns,
    their hashes per level, and the ``hash`` at the top.  ``below`` counts the levels done already."""
    slot = F.pmod("place", F.lit(SLOTS))
    rows = nodes.groupBy("tree", "n", F.floor(F.col("place") / SLOTS).alias("place")).agg(
        *[F.first(F.when(slot == i, F.col("item")), ignorenulls=True).alias(f"item{i}") for i in range(SLOTS)])
    rows = rows.withColumn("levels", F.greatest(F.lit(0), F.least(F.lit(LEVELS), _levels(F.col("n")) - below)))
    rows = rows.select("*", *[F.col(f"item{i}.hash").alias(f"h0_{i}") for i in range(SLOTS)])
    for level in range(1, LEVELS + 1):
        made = []
        for i in range(FANOUT ** (LEVELS - level)):
            own = [F.col(f"h{level - 1}_{j}") for j in range(FANOUT * i, FANOUT * i + FANOUT)]
            # A tree's last levels can end inside the subtree; its single node is then passed on.
            joined = F.when(F.col("levels") >= level, F.sha2(F.concat_ws("", *own), 256)).otherwise(own[0])
            made.append(F.when(own[0].isNotNull(), joined).alias(f"h{level}_{i}"))
        rows = rows.select("*", *made)
    return rows.withColumnRenamed(f"h{LEVELS}_0", "hash")


def _paths(subtrees: DataFrame, above: DataFrame) -> DataFrame:
    """The children of all subtrees with their whole path: the siblings inside the subtree, then the path from ``above``.

    Other columns of ``above`` (``tree``, ``place``, ``path`` ...) are handed down.
    """
    def steps(i: int) -> Column:
        found = []
        for level in range(LEVELS):
            own = i // FANOUT ** level
            first = own - own % FANOUT
            part = lambda a, b: F.concat_ws("", *[F.col(f"h{level}_{j}") for j in range(a, b)])
            found.append(F.struct(part(first, own).alias("before"), part(own + 1, first + FANOUT).alias("after")))
        return F.slice(F.array(*found), 1, F.col("levels"))

    children = F.array(*[F.struct((F.col("place") * SLOTS + i).alias("place"), F.col(f"item{i}").alias("item"),
                                  F.concat(steps(i), F.col("path")).alias("path")) for i in range(SLOTS)])
    present = F.filter(children, lambda c: c["item"].isNotNull())
    handed = [c for c in above.columns if c not in ("tree", "place", "path")]
    return subtrees.join(above, ["tree", "place"]).select("tree", *handed, F.inline(present))


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The stored subtrees of all trees, from the leaves up to one row per tree."""
    spark, tables, nodes = leaves.sparkSession, [], leaves
    while True:
        tables.append(publish(_subtrees(nodes, LEVELS * len(tables)), scratch_path(spark, "subtrees")))
        if tables[-1].where("place > 0").isEmpty():
            return tables
        nodes = tables[-1].select("tree", "n", "place", F.struct("hash").alias("item"))


def _proofs(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's ``item`` and ``path``, given the path of each tree's top in ``above``."""
    for table in reversed(tables):
        found = _paths(table, above)
        above = found.drop("item")
    return found


def with_proofs(leaves: DataFrame, id_col: str, by: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that have their hash in ``leaf``.

    There is one tree per value of ``by`` (NULL is a value of its own and comes first), its leaves ordered by
    ``id_col``.  Rows with the same id are leaves of their own, ordered by hash.  ``fold(leaf, path)``
    equals ``root`` as long as the row is unchanged.  An empty table gives an empty result.  Columns of the
    rows with the names of the new ones are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    # NULL first, then by the value's bytes.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(by).cast("string")), F.lit("0"))
    item = F.struct(F.col(leaf).alias("hash"), F.struct(*kept).alias("row"))
    rows = leaves.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf).alias("hash"), item.alias("item"))
    trees = _grown(placed(rows, "tree", ["id", "hash"]))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.struct("hash", F.col("tree").alias("of")).alias("item"))
    top = _grown(placed(tops, "tree", ["id"]))
    above = top[-1].select("tree", "place", F.array().cast(PATH).alias("path"), F.col("hash").alias("root"))
    groups = _proofs(top, above).select(F.col("item.of").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path",
                                        F.col("item.hash").alias("subroot"), "root")
    return _proofs(trees, groups).select("item.row.*", "subroot", "root", "path")
