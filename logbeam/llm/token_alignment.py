"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so a token of one overlaps one or more of
the other. Such links tell which ids of one vocabulary stand for which of the
other, for moving embeddings, logits or token labels between models.

``align`` finds the links. In each batch of texts, the start of every token
looks up the token of the other side that covers it with an as-of merge; both
directions together give every overlap. ``count_links`` then finds in how many
documents of the whole corpus each pair of ids is linked. Documents are kept
together in blocks of bounded size, and only a block's distinct pairs are
counted, joined and brought back to it. So a pair that nearly every document
holds gives one row for each block, and no task ever needs all pairs.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logbeam.llm.packing import byte_level_encoding

BATCH_BYTES = 1 << 20
BLOCK_BYTES = 1 << 24

# A run of white space and what follows it. No token of either vocabulary crosses the end of such a piece,
# except before a carriage return; Python also takes some separators for white space that tokenizers don't.
_PIECE = re.compile(r"\s*\S+|\s+")
_UNUSUAL = re.compile("[\r\x1c-\x1f]")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

ALIGNED = "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class PairedEncoder:
    """Ids of texts in a byte-level vocabulary (A) and in a piece vocabulary (B).

    Texts are encoded with a space before them. Pieces of text repeat, so their
    ids are kept until the pieces have ``kept`` characters in all.
    """

    def __init__(self, folder: str, kept: int = 8_000_000):
        import sentencepiece

        self._known, self._size, self._kept = {}, 0, kept
        self._a, vocabulary = byte_level_encoding(folder)
        self.a_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._b_bytes = [bytes.fromhex(byte[1]) if (byte := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.b_lengths = np.array([len(token) for token in self._b_bytes], np.int64)

    def _learn(self, pieces: list[str]) -> None:
        # B puts a space before what it encodes; where the piece has none, that space is a token of its own.
        found = self._b.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)
        for piece, b in zip(pieces, found, strict=True):
            b = b if piece[0] == " " else b[1:]
            if piece == " ":  # B gives an empty text no space
                b = [self._b.piece_to_id("▁")]
            same = b"".join([self._b_bytes[i] for i in b]) == piece.encode()
            self._known[piece] = (array("I", self._a(piece)).tobytes(), array("I", b).tobytes()) if same else None
            self._size += len(piece)

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Both sides' ids of each text as 32-bit integers; none for a text that B can't give back."""
        if self._size > self._kept:
            self._known, self._size = {}, 0
        split = [[" " + t] if t and _UNUSUAL.search(t) else _PIECE.findall(" " + t) if t else [] for t in texts]
        self._learn([p for p in dict.fromkeys(chain.from_iterable(split)) if p not in self._known])
        out = []
        for pieces in split:
            ids = [self._known[p] for p in pieces]
            if not ids or None in ids:
                out.append((b"", b""))
            else:
                a, b = zip(*ids)
                out.append((b"".join(a), b"".join(b)))
        return out


@lru_cache(maxsize=1)
def _encoder(folder: str) -> PairedEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return PairedEncoder(folder)


@lru_cache(maxsize=1)
def _digits(numbers: int) -> np.ndarray:
    """The decimal digits of 0 to ``numbers - 1`` as rows of characters, filled up with zero bytes."""
    width = len(str(numbers))
    return np.arange(numbers).astype(f"S{width}").view(np.uint8).reshape(numbers, width)


def _group_texts(a: np.ndarray, b: np.ndarray, a_opens: np.ndarray, b_opens: np.ndarray, a_first: np.ndarray, b_first: np.ndarray, digits: np.ndarray) -> list[bytes]:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``.

    ``a_opens`` and ``b_opens`` tell which tokens begin a group, ``a_first``
    and ``b_first`` where each document's tokens begin, and where the last end.
    """
    a_at, b_at = np.flatnonzero(a_opens), np.flatnonzero(b_opens)
    # A group's A tokens stand before its B tokens.
    a_place = np.arange(len(a)) + b_at[np.cumsum(a_opens) - 1]
    b_place = np.arange(len(b)) + np.append(a_at[1:], len(a))[np.cumsum(b_opens) - 1]
    characters = np.zeros((len(a) + len(b), digits.shape[1] + 1), np.uint8)
    characters[a_place, :-1] = digits[a]
    characters[b_place, :-1] = digits[b]
    characters[:, -1] = ord(",")
    characters[a_place[np.append(a_at[1:], len(a)) - 1], -1] = ord("|")
    characters[b_place[np.append(b_at[1:], len(b)) - 1], -1] = ord(";")
    written = characters != 0
    ends = np.concatenate(([0], np.cumsum(written.sum(axis=1))))[a_first + b_first]
    text = characters[written].tobytes()
    return [text[start : end - 1] if end > start else b"" for start, end in zip(ends[:-1], ends[1:])]


def _align(texts: list[str | None], encoder: PairedEncoder) -> list[pa.Array]:
    """The columns of ``ALIGNED`` from ``n_a`` on for a batch of texts."""
    ids = encoder.encode(texts)
    a, b = (np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in zip(*ids))
    a_first, b_first = (np.concatenate(([0], np.cumsum([len(x) // 4 for x in side]))) for side in zip(*ids))
    n = len(texts)
    if not len(a):
        zeros, empty = pa.array(np.zeros(n, np.int64)), pa.array(np.zeros(n + 1, np.int32))
        return [zeros] * 4 + [pa.array([""] * n), pa.ListArray.from_arrays(empty, pa.array([], pa.int64())), pa.ListArray.from_arrays(empty, pa.array([], pa.int32()))]
    # Both sides hold the same bytes of each document, so places in the batch are keys of document and offset in one.
    a_ends, b_ends = np.cumsum(encoder.a_lengths[a]), np.cumsum(encoder.b_lengths[b])
    a_side = pd.DataFrame({"start": a_ends - encoder.a_lengths[a], "a": np.arange(len(a))})
    b_side = pd.DataFrame({"start": b_ends - encoder.b_lengths[b], "b": np.arange(len(b))})
    of_a = pd.merge_asof(a_side, b_side.assign(covers_from=b_side["start"]), on="start")
    of_b = pd.merge_asof(b_side, a_side.assign(covers_from=a_side["start"]), on="start")
    # Tokens that start together are found from both sides, and begin a group: the tokens before them end together.
    a_opens = (of_a["start"] == of_a["covers_from"]).to_numpy()
    b_opens = (of_b["start"] == of_b["covers_from"]).to_numpy()
    links = pd.concat([of_a[["a", "b"]], of_b.loc[~b_opens, ["a", "b"]]])
    link_a, link_b = links["a"].to_numpy(), links["b"].to_numpy()
    document = np.searchsorted(a_first, link_a, "right") - 1
    n_links = np.bincount(document, minlength=n)

    # Ids fit into 31 bits together, as long as their product does.
    size = len(encoder.b_lengths)
    keys, times = np.unique(document * (len(encoder.a_lengths) * size) + a[link_a] * size + b[link_b], return_counts=True)
    holder, pairs = np.divmod(keys, len(encoder.a_lengths) * size)
    bounds = pa.array(np.searchsorted(holder, np.arange(n + 1)).astype(np.int32))
    digits = _digits(max(len(encoder.a_lengths), size))
    groups = _group_texts(a, b, a_opens, b_opens, a_first, b_first, digits)
    n_groups = np.diff(np.concatenate(([0], np.cumsum(a_opens)))[a_first])
    return [
        *(pa.array(x.astype(np.int64)) for x in (np.diff(a_first), np.diff(b_first), n_groups, n_links)),
        pa.array(groups, pa.binary()).cast(pa.string()),
        pa.ListArray.from_arrays(bounds, pa.array(pairs)),
        pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))),
    ]


def align(documents: DataFrame, tokenizer_folder: str) -> DataFrame:
    """The token groups and linked id pairs of each document, with the columns of ``ALIGNED``.

    ``documents`` has ``id`` and ``text``; the folder holds the vocabularies.
    ``groups`` writes the ids of each shortest run of bytes at whose ends both
    sides end a token, in order: ``a1,a2|b1;a3|b2,b3``. ``pairs`` are the
    document's distinct linked pairs, as A's id times the size of B's
    vocabulary plus B's id, and ``times`` how often each is linked. A text that
    is null or empty, or that B can't give back byte by byte, has no tokens.
    """
    names = [field.split()[0] for field in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, read = _encoder(tokenizer_folder), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            row = 0
            while row < len(ends):
                before = ends[row - 1] if row else 0
                end = max(row + 1, int(np.searchsorted(ends, before + BATCH_BYTES, "right")))
                rows = batch.slice(row, end - row)
                columns = _align(rows.column(1).to_pylist(), encoder)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(end - row, block)), rows.column(0), *columns], names)
                read += ends[end - 1] - before
                if read >= BLOCK_BYTES:
                    block, read = block + 1, 0
                row = end

    return documents.select(F.col("id").cast("long"), "text").mapInArrow(run, ALIGNED)


def vocabulary_size(tokenizer_folder: str) -> int:
    """The number of ids of vocabulary B."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_folder, "piece_bpe_32k.model")).get_piece_size()


def count_links(aligned: DataFrame, folder: str, b_size: int) -> DataFrame:
    """Adds what the corpus knows about each document's links, in place of ``block``, ``pairs`` and ``times``.

    A pair's count is the number of documents that hold it linked. ``n_best``
    counts the links whose pair has the highest count of all pairs with its A
    id, ties included; ``count_sum`` adds up the counts of all links. Columns
    beyond these are kept. The aligned documents are stored below ``folder``.
    """
    spark = aligned.sparkSession
    aligned.write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    held = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("documents"))
    held.write.parquet(f"{folder}/pairs")
    held = spark.read.parquet(f"{folder}/pairs")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn("a", F.expr(f"pair div {b_size}"))
    # One row for each id of vocabulary A.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    counts = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = held.select("block", "pair").join(counts, "pair")
    kept = [field for field in aligned.schema if field.name not in ("block", "pairs", "times")]
    schema = StructType([*kept]).add("n_best", "long").add("count_sum", "long")

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        count, best = (known[c].to_numpy().astype(np.int64) for c in ("count", "best"))
        pairs, times = (documents[c].combine_chunks() for c in ("pairs", "times"))
        place = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
        times = times.flatten().to_numpy()
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(pairs).to_numpy(zero_copy_only=False))))
        sums = (np.diff(np.concatenate(([0], np.cumsum(times * x[place])))[ends]) for x in (best, count))
        out = documents.select([field.name for field in kept])
        for name, values in zip(("n_best", "count_sum"), sums, strict=True):
            out = out.append_column(name, pa.array(values))
        return out

    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(look_up, schema)
