"""Benchmark decontamination with a distributed positional inverted index.

The words of the training corpus are numbered through each segment of texts,
and every segment stores sorted position lists for its words. A phrase is found
by shifting the lists of its words by their places in the phrase and
intersecting them, the rarest word first; most phrases end at a word that the
segment lacks. With ``slack`` each word may also lie a few words off its place.

Only words that occur in some benchmark item are indexed. A bit table of fixed
size says which, so its size does not grow with the benchmark, and items are
searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.llm.wordarrays import ALPHANUMERIC, blocks

VOCABULARY_BITS = 22
SEGMENT_WORDS = 500_000
ITEM_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class Phrases:
    """Windows of item words: ``words[first[i]:first[i + 1]]`` for the item ``items[i]``."""

    items: list
    words: np.ndarray
    first: np.ndarray


def _phrases(items: list[tuple], window: int) -> Phrases:
    names, hashes, sizes = [], [], []
    for block in blocks(pa.array([text for _, text in items], pa.large_string())):
        words = block.words(ALPHANUMERIC, lower=True)
        for i in range(len(block)):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            for k in range(max(min(len(own), 1), len(own) - window + 1)):
                names.append(items[block.row + i][0])
                hashes.append(own[k : k + window])
                sizes.append(len(hashes[-1]))
    return Phrases(names, np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.cumsum([0, *sizes]))


def _item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Items with a text, in lists of bounded size."""
    block, size = [], 0
    for item, text in items.where("text is not null").select("item", "text").toLocalIterator():
        if block and size + len(text) > ITEM_BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def build_index(documents: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Store and return the index: one row for each segment.

    ``documents`` has long ``id`` and ``text``; ``items`` has ``item`` and
    ``text``. A row holds the ids, word counts and first word numbers of the
    segment's texts, its sorted word hashes, and their position lists end to
    end. Null and empty texts have no words.
    """
    asked = np.zeros(1 << VOCABULARY_BITS, bool)
    low = np.uint64(len(asked) - 1)
    for block in _item_blocks(items):
        asked[(_phrases(block, 1).words & low).astype(np.int64)] = True
    asked = np.packbits(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(asked).view(bool)
        part, number = TaskContext.get().partitionId(), 0
        ids, counts, terms, places, used = [], [], [], [], 0

        def segment() -> pa.RecordBatch:
            term, place = np.concatenate(terms), np.concatenate(places)
            order = np.argsort(term, kind="stable")
            term = term[order]
            begin = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, np.int64)
            n_words = np.concatenate(counts)
            values = {
                "segment": pa.array([(part << 32) + number]),
                "ids": _one_list(pa.concat_arrays(ids)),
                "n_words": _one_list(pa.array(n_words)),
                "first": _one_list(pa.array(np.cumsum(n_words) - n_words)),
                "terms": _one_list(pa.array(term[begin].view(np.int64))),
                "begin": _one_list(pa.array(np.append(begin, len(term)).astype(np.int32))),
                "positions": _one_list(pa.array(place[order].astype(np.int32))),
            }
            return pa.RecordBatch.from_pydict(values)

        for batch in batches:
            for block in blocks(batch.column(1)):
                words = block.words(ALPHANUMERIC, lower=True)
                at = np.flatnonzero(wanted[(words.hashes & low).astype(np.int64)])
                ids.append(batch.column(0).slice(block.row, len(block)))
                counts.append(words.counts.astype(np.int64))
                terms.append(words.hashes[at])
                places.append(at + used)
                used += len(words.starts)
                if used >= SEGMENT_WORDS:
                    yield segment()
                    number += 1
                    ids, counts, terms, places, used = [], [], [], [], 0
        if ids:
            yield segment()

    schema = "segment long, ids array<long>, n_words array<long>, first array<long>, terms array<long>, begin array<int>, positions array<int>"
    documents.select("id", "text").mapInArrow(run, schema).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class _Segment:
    def __init__(self, row: dict):
        self.first = np.asarray(row["first"].values)
        self.terms = np.asarray(row["terms"].values).view(np.uint64)
        self.begin = np.asarray(row["begin"].values)
        self.positions = np.asarray(row["positions"].values)
        self.n_words = np.asarray(row["n_words"].values)

    def occurrences(self, phrases: Phrases, slack: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each phrase that occurs, with the numbers of the texts that hold it and the words there from and up to which it runs."""
        ends = self.first + self.n_words
        if not len(self.terms) or not len(phrases.items):
            return
        at = np.minimum(np.searchsorted(self.terms, phrases.words), len(self.terms) - 1)
        sizes = np.where(self.terms[at] == phrases.words, self.begin[at + 1] - self.begin[at], 0)
        for p in np.flatnonzero(np.minimum.reduceat(sizes, phrases.first[:-1])):
            own = slice(phrases.first[p], phrases.first[p + 1])
            starts = None
            for k in np.argsort(sizes[own], kind="stable"):
                t = at[own][k]
                shifted = self.positions[self.begin[t] : self.begin[t + 1]] - k
                if starts is None:
                    starts, text = shifted, np.searchsorted(ends, shifted + k, "right")
                elif slack:
                    # The word must be near its place, and in the same text as the rarest one.
                    near = np.searchsorted(shifted, np.maximum(starts - slack, self.first[text] - k))
                    found = shifted[np.minimum(near, len(shifted) - 1)]
                    holds = (near < len(shifted)) & (found <= np.minimum(starts + slack, ends[text] - 1 - k))
                    starts, text = starts[holds], text[holds]
                else:
                    near = np.minimum(np.searchsorted(shifted, starts), len(shifted) - 1)
                    holds = shifted[near] == starts
                    starts, text = starts[holds], text[holds]
                if not len(starts):
                    break
            else:
                begin, end = starts - self.first[text], starts + (own.stop - own.start) - self.first[text]
                if slack:
                    begin, end = np.maximum(begin, 0), np.minimum(end, self.n_words[text])
                # An exact phrase must not run from one text into the next.
                inside = (begin >= 0) & (end <= self.n_words[text])
                if inside.any():
                    yield p, text[inside], begin[inside], end[inside]


def find_phrases(index: DataFrame, items: DataFrame, folder: str, window: int = 10, slack: int = 0) -> DataFrame:
    """Where windows of ``window`` item words occur in the indexed texts.

    An item of fewer words, but not none, is one window. Returns a row for each
    text and item: ``segment``, ``text`` (the text's number there), ``item`` and
    ``runs``, the matched word ranges, which may overlap. With ``slack`` 0
    phrases are exact; else each word may be that many words off.
    """
    spark = index.sparkSession
    kind = dict(items.dtypes)["item"]
    schema = f"segment long, text int, item {kind}, runs array<struct<from:long,to:long>>"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in _item_blocks(items):
        phrases = _phrases(block, window)

        def run(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i] for name in batch.schema.names}
                    segment, found = _Segment(row), {}
                    for p, *places in segment.occurrences(phrases, slack):
                        for text, start, end in zip(*(x.tolist() for x in places), strict=True):
                            found.setdefault((text, phrases.items[p]), []).append({"from": start, "to": end})
                    if found:
                        texts, names = zip(*found, strict=True)
                        runs = pa.array(list(found.values()), pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))
                        yield pa.RecordBatch.from_arrays([pa.array([row["segment"].as_py()] * len(found)), pa.array(texts, pa.int32()), pa.array(names), runs], ["segment", "text", "item", "runs"])

        index.mapInArrow(run, schema).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def contamination_report(documents: DataFrame, items: DataFrame, folder: str, window: int = 10) -> DataFrame:
    """For every document, how much of it occurs in benchmark items.

    ``documents`` has long ``id`` and ``text``, ``items`` has ``item`` and
    ``text``. Returns ``id``, ``n_words``, ``n_hit`` (words inside any occurring
    window) and ``items``, the distinct items found, sorted as strings.
    Documents are counted row by row, so null and repeated ids are allowed.
    """
    index = build_index(documents, items, f"{folder}/index")
    matches = find_phrases(index, items, f"{folder}/matches", window)
    runs = F.array_sort(F.flatten(F.collect_list("runs")))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))

    def add(seen, run):
        fresh = F.greatest(run["to"] - F.greatest(run["from"], seen["end"]), F.lit(0))
        return F.struct((seen["hit"] + fresh).alias("hit"), F.greatest(seen["end"], run["to"]).alias("end"))

    hits = matches.groupBy("segment", "text").agg(F.aggregate(runs, start, add)["hit"].alias("n_hit"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    texts = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("text", "of"))
    texts = texts.select("segment", "text", F.col("of.ids").alias("id"), F.col("of.n_words").alias("n_words"))
    report = texts.join(hits, ["segment", "text"], "left")
    return report.select("id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
