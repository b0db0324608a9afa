"""Language identification by compression.

For each language a zstandard dictionary of raw sample text is made from
labelled documents. A text is compressed with every dictionary, in short
pieces so that the dictionary matters from start to end, and the language whose
dictionary gives the fewest bytes wins. Narrow margins are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logbeam.llm.wordarrays import blocks

PIECE_BYTES = 1024
DICTIONARY_BYTES = 16_000
LEVEL = 5
UNKNOWN = "und"
_SPACE = 0x20
_LETTERS = np.array([b if b >= 0x80 or 0x61 <= b <= 0x7A else _SPACE for b in range(256)], np.uint8)


def _letters(texts: pa.Array) -> Iterator[bytes]:
    """Each text in lower case, with every run of ASCII characters that are no letters as one space."""
    for block in blocks(pc.utf8_lower(texts)):
        data = _LETTERS[block.data]
        keep = np.ones(len(data), bool)
        keep[1:] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
        bounds = np.concatenate(([0], np.cumsum(keep)))[block.bounds]
        data = data[keep].tobytes()
        for i in range(len(block)):
            yield data[bounds[i] : bounds[i + 1]]


def _pieces(text: bytes) -> list[bytes]:
    return [text[at : at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]


def learn_dictionaries(samples: DataFrame, limit: int = 400) -> dict[str, bytes]:
    """A dictionary for every language, from at most ``limit`` of its documents.

    ``samples`` has ``id``, ``text`` and ``lang``. Pieces are taken evenly from
    all of a language's sample; null languages and texts are left out. However
    many languages there are, the ids are read once and the texts once, and only
    the chosen pieces reach the driver.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(_letters(batch.column(2))):
                pieces = _pieces(text)
                lang, rank = (pa.array([batch.column(i)[row].as_py()] * len(pieces), batch.schema.types[i]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([lang, rank, pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], ["lang", "rank", "number", "piece"])

    known = samples.where("lang is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = known.select("id", "lang").withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= limit)
    # At most ``limit`` rows for each language.
    picked = F.broadcast(picked.groupBy("id", "lang").agg(F.min("rank").alias("rank")))
    pieces = known.join(picked, ["id", "lang"]).select("lang", "rank", "text").mapInArrow(cut, "lang string, rank int, number int, piece binary")
    every = Window.partitionBy("lang")
    step = F.greatest(F.lit(1), F.floor(F.count("*").over(every) * PIECE_BYTES / DICTIONARY_BYTES))
    placed = pieces.select("*", (F.row_number().over(every.orderBy("rank", "number", "piece")) - 1).alias("place"), step.alias("step"))
    found = {}
    for lang, _, piece in sorted(placed.where("place % step = 0").select("lang", "place", "piece").collect()):
        found[lang] = found.get(lang, b"") + bytes(piece)
    return {lang: text[:DICTIONARY_BYTES] for lang, text in found.items() if len(text) >= 8}


class _Compressors:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = list(dictionaries)
        self._by_lang = []
        for text in dictionaries.values():
            shape = zstandard.ZstdCompressionParameters.from_level(LEVEL, dict_size=len(text), source_size=PIECE_BYTES)
            data = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=shape)
            self._by_lang.append(zstandard.ZstdCompressor(dict_data=data, compression_params=shape).compress)

    def sizes(self, text: bytes) -> list[int]:
        pieces = _pieces(text)
        return [sum(map(len, map(compress, pieces))) for compress in self._by_lang]


def identify(documents: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """``id``, ``lang``, ``score`` and ``rejected`` for every whole text.

    ``score`` runs from 0, when two languages compress alike, towards 1.
    ``rejected`` marks texts whose best two sizes differ by less than ``margin``
    of the larger. Null texts and those without a letter are ``und``, with score
    0, as is every text when there is no dictionary. Ties go to the language
    first in alphabetical order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _Compressors(dictionaries)
        for batch in batches:
            letters = pc.match_substring_regex(batch.column(1), r"\pL").fill_null(False).to_pylist()
            langs, gaps = [], []
            for text, has_letter in zip(_letters(batch.column(1)), letters, strict=True):
                if not has_letter or not dictionaries:
                    langs.append(UNKNOWN)
                    gaps.append(0.0)
                    continue
                sizes = compressors.sizes(text)
                best = int(np.argmin(sizes))
                rest = min([s for i, s in enumerate(sizes) if i != best], default=sizes[best])
                langs.append(compressors.names[best])
                gaps.append(1 - sizes[best] / rest)
            gap = np.array(gaps, float)
            columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(gap / (gap + 0.05)), pa.array(gap < margin)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "score", "rejected"])

    return documents.select("id", "text").mapInArrow(run, "id long, lang string, score double, rejected boolean")
