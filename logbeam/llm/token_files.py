"""Tokenized documents as compact binary files that training loaders can map into memory.

A file holds the token ids of many documents as one array, two bytes each where
the vocabulary allows. Where a document begins, and which id it has, are rising
sequences, kept in Elias-Fano code: the low bits of every value packed side by
side, the high bits as a bit vector with one set bit for each value. That takes
about two bits a document more than its low bits, and a sampled select finds a
single offset without unpacking the rest or a table of 64-bit numbers.

Spark writes and reads the files itself, so they can lie wherever it can write,
and a task that is lost leaves no half-written file.
"""

from __future__ import annotations

import mmap
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE_BYTES = 1 << 25
SAMPLE = 256  # set bits from one sampled position to the next
_SEQUENCE = struct.Struct("<QQB7x")  # values, bytes of the bit vector, low bits
# Mark, version, bytes of an id, documents, those without an id, the first id, token ids, and the file's place: part and number.
_HEADER = struct.Struct("<4sHHQQqQII")
_MARK, _VERSION = b"TOKS", 1


class EliasFano:
    """A rising sequence of integers from 0 on, read from the bytes that ``pack`` gives."""

    def __init__(self, data: memoryview):
        self._n, size, self._low_bits = _SEQUENCE.unpack_from(data)
        lows = (self._n * self._low_bits + 7) // 8
        samples = 4 * (-(-self._n // SAMPLE))
        at = np.cumsum([_SEQUENCE.size, samples, lows, size])
        self._samples = np.frombuffer(data[at[0] : at[1]], "<u4")
        self._lows = np.frombuffer(data[at[1] : at[2]], np.uint8)
        self._highs = np.frombuffer(data[at[2] : at[3]], np.uint8)
        self.size = int(at[3])

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        n, last = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (last // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        lows = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        highs = np.packbits(bits, bitorder="little")
        return b"".join([_SEQUENCE.pack(n, len(highs), low_bits), places[::SAMPLE].astype("<u4").tobytes(), lows.tobytes(), highs.tobytes()])

    def __len__(self) -> int:
        return self._n

    def _low(self, i: int) -> int:
        start = i * self._low_bits
        piece = self._lows[start // 8 : (start + self._low_bits + 7) // 8].tobytes()
        return int.from_bytes(piece, "little") >> start % 8 & (1 << self._low_bits) - 1

    def __getitem__(self, i: int) -> int:
        """The value at place ``i``: the sampled set bit before it, then those between."""
        if not 0 <= i < self._n:
            raise IndexError(i)
        place, left = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte = place // 8
        left += int(np.unpackbits(self._highs[byte : byte + 1], bitorder="little")[: place % 8].sum())
        while True:
            found = np.flatnonzero(np.unpackbits(self._highs[byte : byte + SAMPLE], bitorder="little"))
            if left < len(found):
                return (8 * byte + int(found[left]) - i << self._low_bits) | self._low(i)
            byte, left = byte + SAMPLE, left - len(found)

    def values(self) -> np.ndarray:
        """All values, as unsigned 64-bit integers."""
        highs = np.flatnonzero(np.unpackbits(self._highs, bitorder="little")) - np.arange(self._n)
        bits = np.unpackbits(self._lows, count=self._n * self._low_bits, bitorder="little").reshape(self._n, self._low_bits)
        lows = (bits.astype(np.uint64) << np.arange(self._low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return highs.astype(np.uint64) << np.uint64(self._low_bits) | lows


class TokenFile:
    """The documents of one file: ``len``, ``file[i]`` for the token ids of the document at place ``i``, ``ids``."""

    def __init__(self, data: bytes | memoryview | mmap.mmap):
        data = memoryview(data)
        mark, version, width, documents, self._without_id, self._first, self.tokens, self.part, self.number = _HEADER.unpack_from(data)
        if (mark, version) != (_MARK, _VERSION):
            raise ValueError("not a token file of a known version")
        end = _HEADER.size + width * self.tokens
        self.stream = np.frombuffer(data[_HEADER.size : end], f"<u{width}")
        self.ends = EliasFano(data[end:])
        self._ids = EliasFano(data[end + self.ends.size :])

    @classmethod
    def open(cls, path: str) -> TokenFile:
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    @staticmethod
    def pack(ids: list[int | None], documents: list[np.ndarray], width: int, part: int = 0, number: int = 0) -> bytes:
        """The bytes of a file; ``ids`` rise, and those that are null come first."""
        known = np.array([i for i in ids if i is not None], np.int64)
        first = int(known[0]) if len(known) else 0
        stream = np.concatenate([np.zeros(0, f"<u{width}"), *documents]).astype(f"<u{width}")
        header = _HEADER.pack(_MARK, _VERSION, width, len(ids), len(ids) - len(known), first, len(stream), part, number)
        ends = np.cumsum([len(d) for d in documents], dtype=np.int64)
        # Differences of 64-bit integers fit into unsigned ones.
        return b"".join([header, stream.tobytes(), EliasFano.pack(ends), EliasFano.pack(known.astype(np.uint64) - np.uint64(first % (1 << 64)))])

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.stream[self.ends[i - 1] if i else 0 : self.ends[i]]

    @property
    def ids(self) -> list[int | None]:
        known = (self._ids.values() + np.uint64(self._first % (1 << 64))).astype(np.int64)
        return [None] * self._without_id + known.tolist()


class LowerCaseEncoder(dict):
    """Token ids of texts in a vocabulary that ignores case and white space, as in ``word_bpe_49k.json``.

    White space always ends a token, so words are encoded one by one and kept.
    """

    _SPECIAL = re.compile("[\x1c-\x1f]")  # separators that Python takes for white space and the tokenizer doesn't
    # ASCII and the letters of western European languages. The tokenizer changes nothing but their case before it splits words.
    _PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
    _PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

    def __init__(self, path: str, kept: int = 600_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self._tokenizer, self._kept, self._parts = Tokenizer.from_file(path), kept, {}
        self._byte_characters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.size = self._tokenizer.get_vocab_size()

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) >= self._kept:
                self._parts.clear()
            characters = part if part.isascii() else self._byte_characters(part)[0][0]
            ids = self._parts[part] = array("I", [token.id for token in self._tokenizer.model.tokenize(characters)]).tobytes()
        return ids

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._kept:
            self.clear()
        plain = self._PLAIN.fullmatch(word) and "<|" not in word
        ids = b"".join(map(self._part, self._PARTS.findall(word.lower()))) if plain else self._whole(word)
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        ids = self._whole(text) if self._SPECIAL.search(text) else b"".join(map(self.__getitem__, text.split()))
        return np.frombuffer(ids, np.uint32)


@lru_cache(maxsize=1)
def _encoder(path: str) -> LowerCaseEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return LowerCaseEncoder(path)


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_token: int = 2, file_bytes: int = FILE_BYTES) -> None:
    """Encodes whole texts and writes them as token files in the order of their ids.

    ``documents`` has a long ``id`` and ``text``; a null text counts as empty,
    and null ids come first; equal ids are ordered by text. ``end_token`` closes every document. A file ends
    once its token ids take ``file_bytes``; a longer document has its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, size = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0, 0
        width = 2 if max(encoder.size - 1, end_token) < 1 << 16 else 4
        end = np.array([end_token], f"<u{width}")
        ids, texts = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                for id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                    ids.append(id)
                    texts.append(np.concatenate([encoder.encode(text or "").astype(end.dtype), end]))
                    size += texts[-1].nbytes
                    if size >= file_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array([TokenFile.pack(ids, texts, width, part, number)])], ["content"])
                        ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([TokenFile.pack(ids, texts, width, part, number)])], ["content"])

    # Ranges are cut by ids alone, so that no texts are sampled for them.
    ordered = documents.select("id", "text").repartitionByRange("id").sortWithinPartitions("id", "text")
    files = ordered.mapInArrow(run, "content binary")
    # The text writer puts a value's bytes into its file as they are, and a line end after them.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start`` and ``ids`` of every document in the files of a folder.

    ``start`` counts the token ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers, whatever width the file has.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                yield pa.RecordBatch.from_pylist([{"part": file.part, "number": file.number, "tokens": file.tokens}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                ends = file.ends.values().astype(np.int64)
                starts, ids = np.concatenate(([0], ends[:-1])), file.ids
                for at in range(0, len(file), 500):
                    texts = [file.stream[a:b].astype("<u4").tobytes() for a, b in zip(starts[at : at + 500], ends[at : at + 500])]
                    places = [pa.array([x] * len(texts), pa.int64()) for x in (file.part, file.number)]
                    columns = [*places, pa.array(ids[at : at + 500], pa.int64()), pa.array(starts[at : at + 500]), pa.array(texts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "number", "id", "start", "ids"])

    totals = files.mapInArrow(measure, "part long, number long, tokens long")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", "number", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    # One row for each file.
    documents = files.mapInArrow(run, "part long, number long, id long, start long, ids binary").join(F.broadcast(bases), ["part", "number"])
    return documents.select("id", (F.col("base") + F.col("start")).alias("start"), "ids")
