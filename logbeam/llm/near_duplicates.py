"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of word shingles and gets one minimum for each of many
hash functions. Bands of whole minima name buckets in which similar texts meet;
only the low bits of the minima are kept beside them, packed into integers, and
the share of equal low bits, corrected for chance collisions, estimates the
similarity. Candidates that the estimate leaves plausible are confirmed on
their full shingle sets.

Equal texts are one class from the start, so copies never pair up. In a bucket
each class first meets only the smallest one; once those links have formed
components, further pairs are looked at only across components, and leave the
join only if their signatures make them plausible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.components import connected_components
from logbeam.llm.wordarrays import Words, blocks, mix, span_hashes

_LONG = pa.int64()


@dataclass(frozen=True)
class MinHash:
    """Shingle length, similarity threshold in percent, and the shape of the signatures.

    With 28 bands of 4 minima a pair at similarity 0.75 misses every bucket
    with a probability of 2 in 100,000. All ``minima`` leave their ``low_bits``
    in the signature, and pairs estimated more than ``slack`` below the
    threshold (over four standard deviations) are not confirmed.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 28
    band_minima: int = 4
    minima: int = 768
    low_bits: int = 2
    slack: float = 0.078

    @property
    def packed_words(self) -> int:
        return -(-self.minima * self.low_bits // 64)


def _shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a block, and where each text's begin."""
    at, hashes = words.windows(n, whole_if_shorter=True)
    text = words.text_of[at]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(words.counts) + 1))


def _signatures(hashes: np.ndarray, first: np.ndarray, shape: MinHash) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of each non-empty set."""
    full = np.flatnonzero(np.diff(first))
    begin = first[full]
    minima = np.zeros((shape.minima, len(full)), np.uint32)
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    factors = mix(np.arange(1, shape.minima + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    value = np.empty_like(low)
    for k in range(shape.minima if len(full) else 0):
        np.multiply(low, factors[k], out=value)
        np.add(value, high, out=value)
        np.minimum.reduceat(value, begin, out=minima[k])
    bands = np.zeros((len(full), shape.bands), np.uint64)
    for b in range(shape.bands):
        key = np.full(len(full), b + 1, np.uint64)
        for row in minima[b * shape.band_minima : (b + 1) * shape.band_minima]:
            key = mix(key + row)
        bands[:, b] = key
    # The upper end of a minimum is nearly always zero, so bits are taken from a mixed copy.
    bits = mix(minima.astype(np.uint64)) & np.uint64((1 << shape.low_bits) - 1)
    packed = np.zeros((len(full), shape.packed_words), np.uint64)
    for k in range(shape.minima):
        at = k * shape.low_bits
        packed[:, at // 64] |= bits[k] << np.uint64(at % 64)
    return bands, packed


def sign(documents: DataFrame, shape: MinHash) -> DataFrame:
    """``id``, number of shingles, a hash of the words, band keys and packed low bits of each text.

    ``documents`` has long ``id`` and string ``text``. Texts without words, and
    null texts, have no shingles and null signatures.
    """
    if 64 % shape.low_bits:
        raise ValueError("low_bits must divide 64")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for block in blocks(texts):
                words = block.words(lower=True)
                hashes, first = _shingles(words, shape.shingle_words)
                bands, packed = _signatures(hashes, first, shape)
                sizes = np.diff(first)
                full = sizes > 0
                _, whole = _whole_texts(words)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(block.row, len(block)),
                        pa.array(sizes.astype(np.int64)),
                        _spread(whole.view(np.int64), full),
                        _lists(bands, full),
                        _lists(packed, full),
                    ],
                    ["id", "n_shingles", "words", "bands", "bits"],
                )

    return documents.select("id", "text").mapInArrow(run, "id long, n_shingles long, words long, bands array<long>, bits array<long>")


def _whole_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index and hash of all words of each text that has any."""
    full = np.flatnonzero(words.counts)
    return full, span_hashes(words.hashes, words.first[full], words.first[full + 1])


def _spread(values: np.ndarray, where: np.ndarray) -> pa.Array:
    out = np.zeros(len(where), np.int64)
    out[where] = values
    return pa.array(out, mask=~where)


def _lists(rows: np.ndarray, where: np.ndarray) -> pa.Array:
    offsets = np.zeros(len(where) + 1, np.int32)
    np.cumsum(where * rows.shape[1], out=offsets[1:])
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1).view(np.int64)), mask=pa.array(~where))
    return lists


def shingle_sets(documents: DataFrame, shape: MinHash) -> DataFrame:
    """``id`` and the full set of shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, first = _shingles(block.words(lower=True), shape.shingle_words)
                sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.row, len(block)), sets], ["id", "shingles"])

    return documents.select("id", "text").mapInArrow(run, "id long, shingles array<long>")


def _packed(side: str, shape: MinHash) -> list[Column]:
    """The signature as plain columns, which a join compares much faster than an array."""
    return [F.get("bits", F.lit(i)).alias(f"{side}{i}") for i in range(shape.packed_words)]


def _plausible(shape: MinHash) -> Column:
    """Whether sizes and signatures of the sides ``x`` and ``y`` allow the threshold.

    Low bits also agree by chance, which lowers the number that may differ. Sets
    whose sizes differ too much cannot reach the threshold at all.
    """
    mask = sum(1 << i for i in range(0, 64, shape.low_bits))
    mask -= (mask >> 63) << 64
    unequal = []
    for i in range(shape.packed_words):
        x = F.col(f"x{i}").bitwiseXOR(F.col(f"y{i}"))
        folded = reduce(Column.bitwiseOR, (F.shiftrightunsigned(x, k) for k in range(shape.low_bits)))
        unequal.append(F.bit_count(folded.bitwiseAND(F.lit(mask).cast("long"))))
    similarity = shape.percent / 100 - shape.slack
    most = int(shape.minima * (1 - similarity) * (1 - 0.5**shape.low_bits))
    sizes = (100 * F.col("nx") >= shape.percent * F.col("ny")) & (100 * F.col("ny") >= shape.percent * F.col("nx"))
    return sizes & (reduce(Column.__add__, unequal) <= most)


def _confirmed(pairs: DataFrame, texts: DataFrame, folder: str, shape: MinHash) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the threshold."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    ids = pairs.select(F.col("a").alias("id")).distinct().union(pairs.select("b").distinct()).distinct()
    shingle_sets(texts.join(ids, "id", "left_semi"), shape).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    enough = 100 * common >= shape.percent * (F.size("x") + F.size("y") - common)
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def group_near_duplicates(documents: DataFrame, folder: str, shape: MinHash = MinHash()) -> DataFrame:
    """Group texts linked, directly or through others, by similar shingle sets.

    ``documents`` has long ``id`` (distinct, not null) and ``text``. Returns for
    each document ``id``, ``n_shingles`` and ``component``, the smallest id of
    its group. Texts without words stand alone. Work tables go below ``folder``.
    """
    spark = documents.sparkSession
    sign(documents, shape).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    kind = ["words", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*kind).agg(F.min("id").alias("class"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    members = signed.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    entries = members.select("id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    entries.join(buckets.select("band", "least"), "band").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")

    stars = met.where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    x = signed.select(F.col("id").alias("a"), F.col("n_shingles").alias("nx"), *_packed("x", shape))
    y = signed.select(F.col("id").alias("b"), F.col("n_shingles").alias("ny"), *_packed("y", shape))
    stars = stars.join(x, "a").join(y, "b").where(_plausible(shape)).select("a", "b")
    links = _confirmed(stars, documents, f"{folder}/stars", shape).checkpoint()
    roots = connected_components(links)

    # Pairs that no smallest member stood for: the same bucket, different components.
    placed = met.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = placed.where("id != least").join(mixed.select("band"), "band", "left_semi").select("band", "id", "root")
    x = placed.join(signed, "id").select("band", F.col("id").alias("a"), F.col("root").alias("rx"), F.col("bands").alias("ax"), F.col("n_shingles").alias("nx"), *_packed("x", shape))
    y = placed.join(signed, "id").select("band", F.col("id").alias("b"), F.col("root").alias("ry"), F.col("bands").alias("ay"), F.col("n_shingles").alias("ny"), *_packed("y", shape))
    once = x["band"] == F.array_min(F.array_intersect("ax", "ay"))
    across = x.join(y, (x["band"] == y["band"]) & (F.col("rx") < F.col("ry")) & _plausible(shape) & once).select("a", "b")
    more = _confirmed(across, documents, f"{folder}/across", shape)
    roots = connected_components(links.union(more)).withColumnRenamed("node", "class")

    final = classes.join(roots, "class", "left").select(*kind, F.coalesce("root", "class").alias("component"))
    return signed.join(final, kind, "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
