"""A Merkle manifest of a dataset, with a proof for every record.

Records are leaves of one tree per group (a source, say), in the order of their
ids, and the groups' roots are leaves of a tree above them. Whoever holds the
dataset's root can check any record with its own proof alone: the hashes of its
siblings on the way up.

Proofs are built by pointer jumping. A node first holds the siblings towards
its parent. Joining nodes with the nodes that they point to puts two such
segments together and doubles the distance, so trees of a billion leaves need
five joins. Only every second level has to go on, so each join reads fewer
inner nodes. A key is shared by the leaves below one node: at most 6,561 of
them up to the fourth join, and later ones meet so few nodes that these are
broadcast. No group of records is ever brought together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN = 3  # children of a node
STEP = 5  # levels that one shuffle builds
# From this level on a node stands for over 14 million leaves, in trees that have that many.
FEW_NODES_LEVEL = 16


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as lower-case hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def record_digest(*fields: Column) -> Column:
    """The leaf of a record: each field as its byte count, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with the siblings of its proof."""

    def parent(node: Column, step: Column) -> Column:
        return digest(F.concat(F.lower(F.hex(step["before"])), node, F.lower(F.hex(step["after"]))))

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's sibling hashes, from the leaf up and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(F.hex(step["before"]), F.hex(step["after"])))
    return digest(F.lower(F.array_join(siblings, "")))


def _numbered(rows: DataFrame, folder: str) -> DataFrame:
    """Adds ``index``, the place in the group, and ``size``, the group's rows, to ``group``, ``node`` and ``record``.

    ``rows`` has also ``order``. They are sorted over all tasks and stored; the
    places then come from one count for each group in each sorted part.
    """
    rows.orderBy("group", "order", "node").drop("order").withColumn("at", F.monotonically_increasing_id()).write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", 33))
    group = Window.partitionBy("group")
    earlier = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = rows.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    runs = runs.select("group", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"))
    return rows.join(runs, ["group", "part"]).select("group", "size", (F.col("at") + F.col("shift")).alias("index"), "node", "record")


def _parents(nodes: Column) -> Column:
    firsts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(FAN))
    return F.transform(firsts, lambda first: digest(F.array_join(F.slice(nodes, first + 1, FAN), "")))


class _Trees:
    """One tree for each ``group``, built ``STEP`` levels at a time and stored below ``folder``."""

    def __init__(self, rows: DataFrame, folder: str):
        self.spark, self.folder = rows.sparkSession, folder
        powers = F.array(*(F.lit(FAN**n) for n in range(40)))
        rows = rows.withColumn("height", F.size(F.filter(powers, lambda leaves: leaves < F.col("size"))))
        self.tables = []
        while True:
            level = STEP * len(self.tables)
            self._build(rows, level).write.parquet(f"{folder}/levels-{level}")
            table = self.spark.read.parquet(f"{folder}/levels-{level}")
            self.tables.append(table)
            self.height = max(table.agg(F.max("height")).head()[0] or 0, level)
            if self.height <= level + STEP:
                break
            rows = table.where(F.col("height") > level + STEP).select(
                "group", "height", F.col("block").alias("index"), F.get(f"level{STEP}", F.lit(0)).alias("node"), F.lit(None).cast(rows.schema["record"].dataType).alias("record")
            )

    @staticmethod
    def _build(rows: DataFrame, level: int) -> DataFrame:
        """Blocks of neighbouring nodes, with the levels above them up to where their paths meet or the tree ends."""
        members = F.array_sort(F.collect_list(F.struct("index", "node", "record")))
        blocks = rows.groupBy("group", "height", F.expr(f"index div {FAN**STEP}").alias("block")).agg(members.alias("members"))
        blocks = blocks.select("group", "height", "block", "members.record", F.col("members.node").alias("level0"))
        for n in range(STEP):
            blocks = blocks.withColumn(f"level{n + 1}", F.when(F.col("height") > level + n, _parents(F.col(f"level{n}"))))
        return blocks

    def roots(self) -> DataFrame:
        """``group`` and the ``node`` at its tree's top."""
        found = []
        for table, level in zip(self.tables, range(0, STEP * len(self.tables), STEP)):
            top = F.get(F.array(*(f"level{n}" for n in range(STEP + 1))), F.col("height") - level)
            found.append(table.where(F.col("height") <= level + STEP).select("group", F.get(top, F.lit(0)).alias("node")))
        return reduce(DataFrame.union, found)

    def _nodes(self, step: int, n: int) -> DataFrame:
        """The nodes of one level below the trees' tops, and leaves that are tops, each with its siblings."""
        level, nodes = step * STEP + n, F.col(f"level{n}")

        def link(node: Column, at: Column) -> Column:
            place = F.pmod(at, F.lit(FAN))
            before, after = F.slice(nodes, at - place + 1, place), F.slice(nodes, at + 2, FAN - 1 - place)
            siblings = F.struct(*(F.unhex(F.array_join(side, "")).alias(name) for side, name in ((before, "before"), (after, "after"))))
            record = F.get("record", at) if level == 0 else F.lit(None)
            return F.struct((F.col("block") * FAN ** (STEP - n) + at).alias("index"), siblings.alias("siblings"), record.alias("record"))

        rows = self.tables[step].where(F.col("height") > level if level else F.lit(True)).select("group", "height", F.explode(F.transform(nodes, link)).alias("at"))
        proof = F.when(F.col("height") > level, F.array("at.siblings")).otherwise(F.array().cast("array<struct<before:binary,after:binary>>"))
        return rows.select("group", "height", F.lit(level).alias("level"), "at.index", proof.alias("proof"), "at.record")

    def proofs(self, above: DataFrame) -> DataFrame:
        """``record``, ``top`` and ``proof`` of every leaf.

        ``above`` has the ``top`` that each ``group`` shall report, and the
        ``rest`` of the proof from the group's root on.
        """

        def begin(nodes: DataFrame) -> DataFrame:
            # Children of a tree's root point beyond it: at most FAN of each group.
            below_root = F.col("height") <= F.col("level") + 1
            last = nodes.where(below_root).join(above, "group").withColumn("proof", F.concat("proof", "rest")).drop("rest")
            return nodes.where(~below_root).withColumn("top", F.lit(None).cast(above.schema["top"].dataType)).unionByName(last)

        def jump(nodes: DataFrame, inner: DataFrame, distance: int) -> DataFrame:
            """Nodes joined with those that they point to, ``distance`` levels above; finished ones have none."""
            further = inner.select("group", F.col("level").alias("next_level"), F.col("index").alias("next"), F.col("proof").alias("more"), F.col("top").alias("next_top"))
            further = F.broadcast(further) if distance >= FEW_NODES_LEVEL else further
            nodes = nodes.withColumns({"next_level": F.col("level") + distance, "next": F.expr(f"index div {FAN**distance}")})
            joined = nodes.join(further, ["group", "next_level", "next"], "left")
            proof = F.when(F.col("more").isNull(), F.col("proof")).otherwise(F.concat("proof", "more"))
            return joined.withColumns({"proof": proof, "top": F.coalesce("top", "next_top")}).select(*nodes.drop("next_level", "next").columns)

        leaves = begin(self._nodes(0, 0))
        levels = [divmod(level, STEP) for level in range(1, self.height)]
        inner = begin(reduce(DataFrame.union, [self._nodes(*at) for at in levels]).drop("record")) if levels else None
        distance = 1
        while distance < self.height:
            inner.write.parquet(f"{self.folder}/reach-{distance}")
            inner = self.spark.read.parquet(f"{self.folder}/reach-{distance}")
            leaves = jump(leaves, inner.where(F.col("level") == distance), distance)
            place = F.col("level") % (2 * distance)
            inner = jump(inner.where(place == 0), inner.where(place == distance), distance)
            distance *= 2
        return leaves.select("record", "top", "proof")


def prove(leaves: DataFrame, folder: str) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to every row of ``leaves``.

    ``leaves`` has ``id``, ``group`` and ``leaf``; other columns are kept.
    Groups are ordered by their UTF-8 bytes with null first, and leaves by
    ``id`` with null first; equal ids are ordered by leaf. While a tree has several
    nodes, every ``FAN`` consecutive ones become the digest of their joined
    hexadecimal digits; the last run may have fewer, even one. ``proof`` lists
    for each level the siblings ``before`` and ``after`` the node, as bytes.
    Tables are stored below ``folder``. An empty table gives none.
    """
    records = F.struct(*leaves.columns)
    group = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    rows = leaves.select(group.alias("group"), F.col("id").alias("order"), F.col("leaf").alias("node"), records.alias("record"))
    trees = _Trees(_numbered(rows, f"{folder}/leaves"), f"{folder}/groups")
    subroots = trees.roots()
    rows = subroots.select(F.lit("").alias("group"), F.col("group").alias("order"), "node", F.struct("group", "node").alias("record"))
    upper = _Trees(_numbered(rows, f"{folder}/subroots"), f"{folder}/top")
    nothing = F.array().cast("array<struct<before:binary,after:binary>>")
    tops = upper.proofs(upper.roots().select("group", F.col("node").alias("top"), nothing.alias("rest")))
    above = tops.select("record.group", F.struct(F.col("record.node").alias("subroot"), F.col("top").alias("root")).alias("top"), F.col("proof").alias("rest"))
    above.write.parquet(f"{folder}/above")
    return trees.proofs(leaves.sparkSession.read.parquet(f"{folder}/above")).select("record.*", "top.*", "proof")
