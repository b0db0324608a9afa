"""URL filters from Bloom filter cascades.

A Bloom filter never misses a listed key but passes some others. All keys the
corpus can ask about are known, so the wrongly passed ones can be listed too:
level 1 encodes the listed keys, level 2 the corpus keys that level 1 passes
wrongly, level 3 the listed keys that level 2 passes, and so on until nothing
is passed wrongly. The first level that lacks a key tells whether it is listed,
exactly, with no join. Only DataFrame functions are used.

The first level is sized by the ratio of corpus keys to listed keys, so that a
cascade takes a few bits for each listed key, however large the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 64
# One position for each key takes the least space. So few keys may have more, which ends the cascade sooner.
FEW_KEYS = 10_000


# Bits in each byte of a filter. Such bytes are ASCII characters, whose codes Spark reads fast.
BYTE_BITS = 7
CHUNK_BYTES = 8192


@dataclass(frozen=True)
class BloomFilter:
    """A bit set with ``hashes`` positions for each key; one constant, however many positions are tested."""

    bits: bytes
    hashes: int
    seed: int

    def might_contain(self, key: Column) -> Column:
        bits = F.lit(self.bits)

        def is_set(at: Column) -> Column:
            byte = F.substring(bits, (F.floor(at / BYTE_BITS) + 1).cast("int"), F.lit(1))
            return F.getbit(F.ascii(byte.cast("string")), F.pmod(at, F.lit(BYTE_BITS)).cast("int")) == 1

        return F.forall(_positions(key, self.seed, self.hashes, len(self.bits)), is_set)


def _positions(key: Column, seed: int, hashes: int, n_bytes: int) -> Column:
    n_bits = F.lit(BYTE_BITS * n_bytes).cast("long")
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), n_bits) for i in range(hashes)))


def build_bloom(keys: DataFrame, n_keys: int, hashes: int, seed: int) -> BloomFilter:
    """A filter over column ``key`` that passes about one in 2**hashes of other keys.

    Spark joins the bits to long texts; the driver only strings these together.
    """
    n_bytes = max(1, math.ceil(n_keys * hashes / math.log(2) / BYTE_BITS))
    at = F.explode(_positions(F.col("key"), seed, hashes, n_bytes))
    ones = keys.select(at.alias("at")).select(
        F.floor(F.col("at") / BYTE_BITS).alias("byte"), F.expr(f"shiftleft(1, cast(at % {BYTE_BITS} as int))").alias("value")
    )
    zeros = keys.sparkSession.range(n_bytes).select(F.col("id").alias("byte"), F.lit(0).alias("value"))
    filled = ones.union(zeros).groupBy("byte").agg(F.bit_or("value").alias("value"))
    in_order = F.array_sort(F.collect_list(F.struct("byte", "value")))
    text = F.array_join(F.transform(in_order, lambda b: F.char(b["value"])), "")
    chunks = filled.groupBy(F.floor(F.col("byte") / CHUNK_BYTES).alias("chunk")).agg(text.alias("text")).collect()
    return BloomFilter("".join(c["text"] for c in sorted(chunks)).encode("ascii"), hashes, seed)


@dataclass(frozen=True)
class FilterCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed; null for a null key."""
        answer = F.when(key.isNull(), None)
        for n, level in enumerate(self.levels, 1):
            answer = answer.when(~level.might_contain(key), F.lit(n % 2 == 0))
        return answer.otherwise(F.lit(len(self.levels) % 2 == 1))


def build_cascade(listed: DataFrame, universe: DataFrame) -> FilterCascade:
    """Encode the column ``key`` of ``listed`` for exact answers on that of ``universe``.

    Both tables hold each key once and are read several times, so pass stored
    tables. Listed keys that the corpus never asks about do no harm. An empty
    list gives a cascade that contains nothing.
    """
    n_listed = listed.count()
    if not n_listed:
        return FilterCascade(())
    others = universe.join(listed, "key", "left_anti")
    hashes = max(1, math.ceil(math.log2(max(2.0, universe.count() / n_listed))))
    levels = [build_bloom(listed, n_listed, hashes, 1)]
    inside, outside = listed, others
    while len(levels) < MAX_LEVELS:
        # What the last level should not pass but does is encoded by the next.
        outside = outside.where(levels[-1].might_contain(F.col("key")))
        n = outside.count()
        if not n:
            return FilterCascade(tuple(levels))
        levels.append(build_bloom(outside, n, 1 if n > FEW_KEYS else 8, len(levels) + 1))
        inside, outside = outside, inside
    raise RuntimeError(f"{MAX_LEVELS} levels still pass other keys; are the keys distinct?")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every ``domain/path`` rule that could fit a url: its host and parent domains, with the start of its path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def _path_or_root(path: Column) -> Column:
    """The path under which a url's site is looked up: a listed domain counts for urls without a path too."""
    return F.when(path == "", F.lit("/")).otherwise(path)


@dataclass(frozen=True)
class UrlRules:
    """Rules and a block list as cascades over one universe of ``domain/path`` keys.

    ``ruled`` holds the keys of all rules, ``blocking`` those of blocking rules,
    and ``listed`` those of the block list.
    """

    ruled: FilterCascade
    blocking: FilterCascade
    listed: FilterCascade
    path_lengths: tuple[int, ...]

    def judge(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each row.

        The longest rule that fits decides, and none fits a url without a path.
        Without a rule, a page is blocked if the block list has its domain or a
        parent, whatever the path, else allowed. A null url has
        an empty host and path, no rule, and is allowed.
        """
        host, path = split_url(F.col(url))
        keys = rule_keys(F.col("host"), _path_or_root(F.col("path")), list(self.path_lengths))
        longest = F.array_max(F.transform(F.filter("_keys", self.ruled.contains), lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
        rule = F.when(F.col("path") != "", longest["key"])
        blocked = F.when(F.col("rule").isNotNull(), self.blocking.contains(F.col("rule"))).otherwise(F.exists("_keys", self.listed.contains))
        judged = pages.withColumn("host", host).withColumn("path", path).withColumn("_keys", keys)
        return judged.withColumn("rule", rule).withColumn("verdict", F.when(blocked, "block").otherwise("allow")).drop("_keys")


def compile_rules(pages: DataFrame, rules: dict[str, str], block_list: DataFrame, folder: str, url: str = "url") -> UrlRules:
    """Cascades for ``rules`` (``domain/path`` to allow or block) and ``block_list`` (column ``key``, likewise; ``domain/`` is the whole domain).

    The keys that the corpus can ask about are stored below ``folder``, because
    each level of a cascade reads them.
    """
    spark = pages.sparkSession
    pairs = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule))
    ruled = spark.range(1).select(F.explode(pairs).alias("key", "action")).select("key", (F.col("action") == "block").alias("block"))
    ruled.write.parquet(f"{folder}/rules")
    ruled = spark.read.parquet(f"{folder}/rules")
    block_list.select("key").distinct().write.parquet(f"{folder}/listed")
    listed = spark.read.parquet(f"{folder}/listed")
    length = F.length("key") - F.instr("key", "/") + 1
    lengths = sorted(r[0] for r in ruled.select("key").union(listed).select(length).distinct().collect())
    host, path = split_url(F.col(url))
    hosts = pages.select(host.alias("host"), *(F.substring(_path_or_root(path), 1, n).alias(f"p{n}") for n in lengths[-1:])).distinct()
    keys = hosts.select(F.explode(rule_keys(F.col("host"), F.col(f"p{lengths[-1]}"), lengths)).alias("key")).distinct()
    keys.write.parquet(f"{folder}/universe")
    universe = spark.read.parquet(f"{folder}/universe")
    cascades = (build_cascade(keys, universe) for keys in (ruled.select("key"), ruled.where("block").select("key"), listed))
    return UrlRules(*cascades, tuple(lengths))
