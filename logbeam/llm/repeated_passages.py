"""Removal of passages that repeat across documents, by sliding sentence spans.

Texts are cut into sentences. From every sentence a span runs over the next
ones until it has enough words, and its hash is compared over the whole
corpus. Sentences covered by any span that was seen before, in a document with
a smaller id or earlier in the same one, are removed; the first copy stays.

A sentence ends at ``.``, ``!``, ``?``, a line break or before a capital letter.
Longer ones are also cut after the word with the smallest hash in each run of a
few words without such an end. All of these depend on the words close to the cut
alone, so copies are cut alike even where a passage was pasted into the middle
of another sentence, and no sentence is longer than such a run. With the usual
span shape, any 50 words in a row that two texts share therefore hold a whole
span, wherever they start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logbeam.llm.wordarrays import Block, blocks, mix, span_hashes

_CAPITAL = np.array([0x41 <= b <= 0x5A for b in range(256)])
_STOP = np.array([chr(b) in ".!?" for b in range(256)])


@dataclass(frozen=True)
class SpanShape:
    """A span has at least ``sentences`` sentences and ``words`` words; a sentence has at most ``run_words`` words.

    Shared runs of ``4 * run_words + words - 2`` words hold a span, if ``sentences`` of them need no more than that.
    """

    sentences: int = 3
    words: int = 20
    run_words: int = 8


def _lowest(values: np.ndarray, run: int) -> np.ndarray:
    """Which values are the lowest in some ``run`` of values in a row."""
    runs = max(0, len(values) - run + 1)
    low, highest = values[:runs].copy(), np.zeros(len(values), values.dtype)
    for k in range(1, run):
        np.minimum(low, values[k : k + runs], out=low)
    for k in range(run):
        np.maximum(highest[k : k + runs], low, out=highest[k : k + runs])
    return highest == values


def _spans(block: Block, shape: SpanShape) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash, first byte and end byte (up to the next word) of every span of a block."""
    words = block.words()
    n = len(words.starts)
    none = np.zeros(0, np.int64)
    if not n:
        return none, none.astype(np.uint64), none, none
    last = np.zeros(n, bool)
    last[words.first[1:][words.counts > 0] - 1] = True
    breaks = np.flatnonzero(block.data == 0x0A)
    ends = last | _STOP[block.data[words.ends - 1]]
    lead = block.data[words.starts]
    second = block.data[np.minimum(words.starts + 1, len(block.data) - 1)]
    capital = _CAPITAL[lead] | ((lead == 0xC3) & (second <= 0x9E))
    ends[:-1] |= capital[1:] | (np.searchsorted(breaks, words.ends[:-1]) != np.searchsorted(breaks, words.starts[1:]))
    # Every text closes with an end, so no run looks past its own text.
    ends |= _lowest(np.where(ends, np.uint64(0), words.hashes | np.uint64(1)), shape.run_words)

    to = np.flatnonzero(ends) + 1  # end word of each sentence
    of = np.concatenate(([0], to[:-1]))
    text = words.text_of[of]
    reach = np.maximum(np.arange(len(of)) + shape.sentences - 1, np.searchsorted(to, of + shape.words))
    keep = reach < len(of)
    keep[keep] = text[reach[keep]] == text[keep]
    a, b = of[keep], to[reach[keep]]
    text = text[keep]
    following = np.append(words.starts, len(block.data))[b]
    stop = np.minimum(following, block.bounds[text + 1])
    return text, span_hashes(words.hashes, a, b), words.starts[a] - block.bounds[text], stop - block.bounds[text]


def sentence_spans(documents: DataFrame, shape: SpanShape = SpanShape()) -> DataFrame:
    """``id``, ``span`` (hash) and ``at`` (its byte range, as start * 2**32 + end) of every span.

    ``documents`` has long ``id`` and ``text``. A span that already occurred in
    its own text, and ended there before this one starts, has a null hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(batch.column(1)):
                text, hashes, start, stop = _spans(block, shape)
                own = mix(hashes + mix(text.astype(np.uint64)))
                order = np.argsort(own, kind="stable")
                fresh = np.append(True, own[order[1:]] != own[order[:-1]])[: len(own)]
                first = order[fresh][np.cumsum(fresh) - 1]
                again = np.zeros(len(own), bool)
                again[order] = start[order] >= stop[first]
                at = (start << 32) | stop
                columns = [ids.take(pa.array(text + block.row)), pa.array(hashes.view(np.int64), mask=again), pa.array(at)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "span", "at"])

    return documents.select("id", "text").mapInArrow(run, "id long, span long, at long")


@F.arrow_udf(StringType())
def _without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    out = []
    for text, ranges in zip(texts, cuts, strict=True):
        if not text.is_valid:
            out.append(None)
            continue
        data, kept, done = text.as_buffer().to_pybytes(), [], 0
        for at in np.sort(np.asarray(ranges.values)):
            start, stop = int(at) >> 32, int(at) & 0xFFFFFFFF
            if start > done:
                kept.append(data[done:start])
            done = max(done, stop)
        out.append(b"".join([*kept, data[done:]]).decode())
    return pa.array(out, pa.string())


def remove_repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", shape: SpanShape = SpanShape()) -> DataFrame:
    """The documents in the same columns, without passages that an earlier document or sentence has.

    Ids are long and distinct; a document with a null id loses nothing. Null and short texts stay as they are, and a text that is
    repeated in full becomes empty. An added column ``removed_spans`` counts
    the spans found earlier elsewhere. The documents are read several times, so
    pass a stored table: finding spans again takes less than storing them all.
    """
    spans = sentence_spans(documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")), shape)
    known = spans.where("span is not null")
    repeated = known.groupBy("span").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = known.join(repeated.select("span", "first"), "span").where("id != first").select("id", "at")
    cuts = later.union(spans.where("span is null").select("id", "at")).groupBy("id").agg(F.collect_list("at").alias("_cuts"))
    cuts = cuts.withColumnRenamed("id", "_cut_id")
    joined = documents.join(cuts, documents[id].cast("long") == F.col("_cut_id"), "left")
    cleaned = _without(F.when(F.col("_cuts").isNotNull(), F.col(text)), F.col("_cuts"))
    spans_cut = F.coalesce(F.size("_cuts"), F.lit(0))
    return joined.withColumn("removed_spans", spans_cut).withColumn(text, F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(cleaned)).drop("_cuts", "_cut_id")
