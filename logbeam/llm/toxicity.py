"""Toxicity scores from a recurrent network over character and word inputs.

Each word gives the network four numbers: how strongly the word itself, two
lengths of its beginning and its ending speak for a toxic document, judged by
the share of labelled documents that have them. The network reads overlapping
windows of words, so it weighs such words in their surroundings; a document's
score is that of its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logbeam.llm.recurrent import WindowNetwork
from logbeam.llm.wordarrays import ALPHANUMERIC, Block, Words, blocks

WINDOW = 32
STRIDE = 16
TABLE_BITS = 18
INPUTS = 4


def _buckets(words: Words) -> np.ndarray:
    """Table rows for the word, its first 4 and 6 bytes, and its last 5."""
    parts = [
        words.hashes,
        words.hasher(words.starts, np.minimum(words.starts + 4, words.ends)),
        words.hasher(words.starts, np.minimum(words.starts + 6, words.ends)),
        words.hasher(np.maximum(words.ends - 5, words.starts), words.ends),
    ]
    return np.stack([(part >> np.uint64(64 - TABLE_BITS)).astype(np.int32) for part in parts])


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log odds that a document with these counts is toxic, against any document; 0 without counts."""
    odds = np.log((toxic + share) / (clean + 1 - share)) - np.log(share / (1 - share))
    return (np.clip(odds, -4, 6) / 2).astype(np.float32)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and its text. A text has at least one window, even without words."""
    count = np.maximum(1, -(-(words.counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return words.first[text] + number * STRIDE, text


def _inputs(values: np.ndarray, words: Words, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(steps, inputs, windows); steps past the end of a text are zero."""
    at = starts + np.arange(WINDOW)[:, None]
    padded = np.concatenate((values, np.zeros((INPUTS, 1), np.float32)), 1)
    at = np.where(at < words.first[text + 1], at, values.shape[1])
    return np.ascontiguousarray(padded[:, at].transpose(1, 0, 2))


@dataclass
class ToxicityModel:
    tables: np.ndarray
    network: WindowNetwork

    def score(self, block: Block) -> np.ndarray:
        words = block.words(ALPHANUMERIC, lower=True)
        values = np.stack([table[rows] for table, rows in zip(self.tables, _buckets(words), strict=True)])
        starts, text = _windows(words)
        logits = self.network.logits(_inputs(values, words, starts, text))
        worst = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(block))))
        return 1 / (1 + np.exp(-worst.astype(float)))


def learn_toxicity(texts: list[str], toxic: np.ndarray, hidden: int = 4, steps: int = 600, seed: int = 5) -> ToxicityModel:
    """Train on labelled texts; ``toxic`` is 0 or 1.

    A document's own words don't count as evidence about itself. It is
    represented by the window with the most evidence at first, then by the one
    that the half-trained network finds worst.
    """
    toxic = np.asarray(toxic, bool)
    share = float(np.clip(toxic.mean(), 0.01, 0.99)) if len(toxic) else 0.1
    counts = np.zeros((2, INPUTS, 1 << TABLE_BITS), np.float32)
    column = pa.array(texts, pa.string())
    for block in blocks(column):
        words = block.words(ALPHANUMERIC, lower=True)
        for k, rows in enumerate(_buckets(words)):
            once = np.unique(words.text_of.astype(np.int64) << TABLE_BITS | rows)
            label = toxic[block.row + (once >> TABLE_BITS)]
            for side in (0, 1):
                np.add.at(counts[side, k], once[label == side] & ((1 << TABLE_BITS) - 1), 1)
    network = WindowNetwork.fresh(INPUTS, hidden, seed)
    model = ToxicityModel(_evidence(counts[1], counts[0], share), network)
    for stage in range(2):
        chosen = []
        for block in blocks(column):
            words = block.words(ALPHANUMERIC, lower=True)
            own = toxic[block.row + words.text_of]
            values = np.stack([_evidence(counts[1, k, rows] - own, counts[0, k, rows] - ~own, share) for k, rows in enumerate(_buckets(words))])
            starts, text = _windows(words)
            x = _inputs(values, words, starts, text)
            worth = network.logits(x) if stage else x.sum((0, 1))
            order = np.lexsort((worth, text))
            chosen.append(x[:, :, order[np.searchsorted(text[order], np.arange(len(block)), "right") - 1]])
        if chosen:
            network.fit(np.concatenate(chosen, 2), toxic.astype(np.float32), steps, seed=stage)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every whole text; null and empty texts are scored as a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(block) for block in blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["id", "score"])

    return documents.select("id", "text").mapInArrow(run, "id long, score double")
