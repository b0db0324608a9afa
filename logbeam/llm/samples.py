"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id: Column, folds: int) -> Column:
    """The fold of a document, from its id written as text."""
    return F.pmod(F.crc32(id.cast("string").cast("binary")), F.lit(folds))


def sample_order() -> list[Column]:
    """An order of a sample that doesn't depend on the files that its rows lie in."""
    return [F.xxhash64("id"), F.col("id")]


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """The documents of at most ``limit`` labelled ids, picked by a hash of the id.

    ``documents`` has ``id``; ``labels`` has ``id`` and ``label``. Labels that
    are null are left out, and an id with several labels takes the largest.
    Sort what is collected by ``sample_order``: learners split and shuffle by place.
    The picked ids are broadcast: there are never more than ``limit``.
    """
    known = labels.where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    return documents.join(F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(limit)), "id")
