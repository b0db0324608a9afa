"""Packing tokenized documents into training sequences by concatenate and cut.

All documents, each closed by an end token, form one endless stream of token
ids that is cut every ``length`` ids. The first pass encodes the texts, stores
the ids and numbers them within each partition; prefix sums over the
partitions' totals then give every document its place in the whole stream, and
the second pass cuts the stored ids where a sequence ends. No row is shuffled,
and only the last sequence can be short.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Splits a text before each run of white space; no token crosses such a place.
_PIECE = re.compile(r"\s*\S+|\s+")
# Separators that Python takes for white space and the tokenizer does not, and the tokenizer's special token.
_UNUSUAL = re.compile("[\x1c-\x1f]|<\\|endoftext\\|>")
# How the byte-level vocabulary splits text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(folder: str) -> tuple[Callable[[str], list[int]], dict[bytes, int]]:
    """The function that gives the byte-level BPE ids of a text, and the vocabulary's tokens with their ids."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding._core_bpe.encode_ordinary, ranks


class WordEncoder(dict):
    """Byte-level BPE ids of words, as little-endian unsigned 32-bit integers.

    Words repeat, so their ids are kept, up to ``kept`` of them. ``folder``
    holds ``byte_bpe_50k.json`` and the same vocabulary as ranks; texts with
    special tokens or unusual separators are left to the tokenizer itself.
    """

    def __init__(self, folder: str, kept: int = 300_000):
        super().__init__()
        self._encode, _ = byte_level_encoding(folder)
        self._folder, self._kept, self._whole = folder, kept, None

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self._encode(piece)).tobytes()
        if len(piece) < 64:
            if len(self) >= self._kept:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _UNUSUAL.search(text):
            if self._whole is None:
                from tokenizers import Tokenizer

                self._whole = Tokenizer.from_file(os.path.join(self._folder, "byte_bpe_50k.json"))
            return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


def encode_documents(documents: DataFrame, tokenizer_folder: str, end_token: int = 1) -> DataFrame:
    """``part``, ``id``, ``before`` (ids earlier in the same part), ``tokens`` (their number) and ``ids`` of each document.

    ``documents`` has long ``id`` and ``text``; a null text has the end token alone.
    """
    end = array("I", [end_token]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = WordEncoder(tokenizer_folder), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [encoder.encode(text or "") + end for text in rows.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                places = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                columns = [pa.array([part] * len(ids), pa.int32()), rows.column(0), pa.array(places), pa.array(sizes), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "id", "before", "tokens", "ids"])

    return documents.select("id", "text").mapInArrow(run, "part int, id long, before long, tokens long, ids binary")


def pack(documents: DataFrame, folder: str, tokenizer_folder: str, length: int = 2048, end_token: int = 1) -> DataFrame:
    """Cut the stream of all documents into sequences of ``length`` ids.

    Returns the pieces: ``id``, ``start`` (the document's ids before the piece),
    ``tokens`` of the whole document, ``sequence``, ``offset`` in it, and
    ``ids``, the piece's own ids as little-endian unsigned 32-bit integers.
    Every id lies in one piece. Encoded documents are stored below ``folder``.
    """
    spark = documents.sparkSession
    encode_documents(documents, tokenizer_folder, end_token).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("total"))
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row for each partition of the first pass, so it is small whatever the texts are.
    placed = encoded.join(F.broadcast(bases), "part").withColumn("place", F.col("base") + F.col("before"))

    def cut(sequence):
        start = F.greatest(sequence * length - F.col("place"), F.lit(0))
        stop = F.least((sequence + 1) * length - F.col("place"), F.col("tokens"))
        ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * (stop - start)).cast("int"))
        return F.struct(start.alias("start"), sequence.alias("sequence"), ((F.col("place") + start) % length).alias("offset"), ids.alias("ids"))

    sequences = F.sequence(F.floor(F.col("place") / length), F.floor((F.col("place") + F.col("tokens") - 1) / length))
    return placed.select("id", "tokens", F.explode(F.transform(sequences, cut)).alias("piece")).select("id", "piece.start", "tokens", "piece.sequence", "piece.offset", "piece.ids")


def training_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence`` and all its ``ids``, for writing training files."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence").agg(joined.alias("ids"))
