"""Steps of the corpus pipeline on documents with unusual columns, and models learned from other file layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logbeam.llm import queries

EXTRA = {"n_words": 7, "removed_spans": 8, "_counts": 9}


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({name: F.lit(value) for name, value in EXTRA.items()})


@pytest.mark.parametrize("step", ["quality", "groups", "passages", "benchmarks"])
def test_steps_keep_columns_named_like_their_own(documents, small_dir, step):
    kept = {
        "quality": lambda: queries.keep_good_quality(documents, small_dir),
        "groups": lambda: queries.keep_one_of_each_group(documents),
        "passages": lambda: queries.drop_repeated_passages(documents),
        "benchmarks": lambda: queries.drop_contaminated(documents, small_dir),
    }[step]()
    assert kept.columns == documents.columns
    rows = kept.collect()
    assert 0 < len(rows) <= documents.count()
    assert {tuple(r[name] for name in EXTRA) for r in rows} == {tuple(EXTRA.values())}
    before = {r.doc_id: r for r in documents.collect()}
    same = [r for r in rows if r == before[r.doc_id]]
    assert len(same) == len(rows) if step != "passages" else all(r.n_chars == len(r.text) for r in rows if r not in same)


@pytest.mark.parametrize("query", [queries.quality_filtered, queries.quality_scores, queries.toxicity_scores])
def test_models_do_not_depend_on_file_layout(spark, small_dir, tmp_path, query):
    for table in ("documents", "labels"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        rows.repartition(7, F.xxhash64("doc_id", F.lit(3))).write.parquet(f"{tmp_path}/{table}.parquet")
    found, expected = sorted(query(spark, str(tmp_path)).collect()), sorted(query(spark, small_dir).collect())
    for a, b in zip(found, expected, strict=True):
        # The network adds 32-bit floats in batches, so its scores are equal but for their last digits.
        assert [x for x in a if not isinstance(x, float)] == [x for x in b if not isinstance(x, float)]
        assert [x for x in a if isinstance(x, float)] == pytest.approx([x for x in b if isinstance(x, float)], abs=1e-5)
