"""Counts over whole texts that quality rules are built from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logbeam.llm.samples import sample_order
from logbeam.llm.wordarrays import Block, blocks, mix, span_hashes

REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters", "n_capitals", "n_marks", "n_digits"]


def _bytes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8))


_SYMBOLS = _bytes("#*$%&|<>")
_MARKS = _bytes("!?")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_CHARACTER_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _repeated_lines(block: Block, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, counted by text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.sort(np.concatenate((block.bounds[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((breaks, block.bounds[1:])), kind="stable")
    text = np.searchsorted(block.bounds[1:], ends, "left")
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, text = starts[has_word], ends[has_word], text[has_word]
    keys = mix(span_hashes(block.codes(), starts, ends) + mix(text.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    return np.bincount(text[order[1:]][again], minlength=len(block))


def _counts(block: Block) -> list[np.ndarray]:
    words = block.words()
    characters = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(_CHARACTER_STARTS[block.data], out=characters[1:])
    lengths = np.zeros(len(words.starts) + 1, np.int64)
    np.cumsum(characters[words.ends] - characters[words.starts], out=lengths[1:])

    at, hashes = words.windows(REPEAT_WINDOW)
    twice = at[_repeated(mix(hashes + mix(words.text_of[at].astype(np.uint64))))]
    covered = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + REPEAT_WINDOW, -1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))

    same = np.zeros(len(words.starts) + 1, np.int64)
    same[2:] = np.cumsum((words.hashes[1:] == words.hashes[:-1]) & (words.text_of[1:] == words.text_of[:-1]))
    by_text = words.first
    return [
        words.counts,
        np.diff(lengths[by_text]),
        block.count(_SYMBOLS),
        _repeated_lines(block, words.starts),
        np.diff(inside[by_text]),
        np.diff(same[by_text]),
        block.count(_CAPITALS),
        block.count(_MARKS),
        block.count(_DIGITS),
    ]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """The counts of each whole text; a null text counts as empty.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts the characters in them, ``n_dup_lines`` the lines with a word that
    equal an earlier line, ``n_repeat_words`` the words in eight-word windows
    found twice or more, and ``n_stutters`` the words that equal the one before.
    """
    parts = [_counts(block) for block in blocks(texts)]
    columns = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], COUNTS)


def count_text(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``documents`` and the counts of ``text``."""
    return documents.select(*keep, text_counts("text").alias("_counts")).select(*keep, "_counts.*")


def ratios() -> dict[str, Column]:
    """Measures of a text that do not depend on its length, from its counts."""
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / words,
        "repeats": F.col("n_repeat_words") / words,
        "stutters": F.col("n_stutters") / words,
        "capitals": F.col("n_capitals") / chars,
        "marks": F.col("n_marks") / words,
        "digits": F.col("n_digits") / chars,
    }


def training_rows(counted: DataFrame) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Ratios and labels of a bounded, labelled sample with ``id``, as arrays on the driver."""
    columns = ratios()
    rows = counted.orderBy(*sample_order()).select(F.col("label").cast("double"), *(c.alias(name) for name, c in columns.items())).collect()
    values = np.array(rows, float).reshape(len(rows), len(columns) + 1)
    return values[:, 1:], values[:, 0], list(columns)
