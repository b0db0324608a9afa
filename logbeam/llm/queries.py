"""The corpus operators applied to a folder of tables, each as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm import benchmark_index, language_id, merkle_manifest, near_duplicates, packing, repeated_passages, sharding, token_alignment, token_files, toxicity, url_filter
from logbeam.llm.decision_list import keep_expression, learn_decision_list
from logbeam.llm.rule_ensemble import RuleEnsemble, learn_rule_ensemble
from logbeam.llm.samples import fold, labelled_sample, sample_order
from logbeam.llm.text_statistics import count_text, ratios, text_counts, training_rows
from logbeam.session import fresh_work_dir

# Rules as domain and start of path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words in the names of sites whose pages no corpus should hold.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")

# Labelled documents that a classifier is fitted on, at most.
TRAINING_DOCUMENTS = 8_000
TOXIC_TRAINING_DOCUMENTS = 5_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document with its shard; shards have near-equal bytes.

    A document counts the UTF-8 bytes of its text plus 1; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    slot = sharding.slot_of(F.col("doc_id"), F.col("text_crc32"))
    loads = sharding.measure(documents, slot, F.col("size"))
    slot_map = sharding.SlotMap.balanced(loads, shards)
    slot_map.save(spark, fresh_work_dir(spark, "slot-map"))
    placed = sharding.place_in_shards(documents, slot, loads, slot_map, [F.col("doc_id"), F.col("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url, by the longest rule that fits or else by the list of unwanted sites.

    The list has every host of the pages with an unwanted word between the dots and hyphens of its name.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    host, _ = url_filter.split_url(F.col("url"))
    unwanted = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, UNWANTED_WORDS)))
    block_list = pages.select(host.alias("host")).where(unwanted).select(F.concat("host", F.lit("/")).alias("key"))
    rules = url_filter.compile_rules(pages, URL_RULES, block_list, fresh_work_dir(spark, "url-rules"))
    return rules.judge(pages).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest id of a group is kept."""
    return _grouped(_table(spark, folder, "documents"))


def _grouped(documents: DataFrame) -> DataFrame:
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    groups = near_duplicates.group_near_duplicates(texts, fresh_work_dir(documents.sparkSession, "near-duplicates"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier document has."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and in which items."""
    return _contamination(_table(spark, folder, "documents"), folder)


def _contamination(documents: DataFrame, folder: str) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    items = _table(spark, folder, "benchmark").select(F.col("item_id").alias("item"), "text")
    report = benchmark_index.contamination_report(texts, items, fresh_work_dir(spark, "benchmark"))
    return report.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The piece of a training sequence that each run of a document's token ids fills."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_folder)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("tokens").alias("doc_tokens"),
        F.col("sequence").alias("sequence_id"),
        "offset",
    )


def pack_documents(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of packed sequences with their token ids; the tokenizer's folder defaults to the environment's ``TOKENIZER_DIR``."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    return packing.pack(texts, fresh_work_dir(documents.sparkSession, "packing"), tokenizer_folder).withColumnRenamed("id", "doc_id")


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in the manifest, and whether a copy of it passes.

    The copy that is checked has lost the line breaks of half its texts, those
    whose id has an even CRC-32, as some exports do.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    text = F.when(fold(F.col("doc_id"), 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = _table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"),
        F.col("source").alias("group"),
        merkle_manifest.record_digest(*map(F.col, fields), F.col("text")).alias("leaf"),
        merkle_manifest.record_digest(*map(F.col, fields), text).alias("copy"),
    )
    proven = merkle_manifest.prove(leaves, fresh_work_dir(spark, "manifest"))
    checked = proven.withColumn("folded_root", merkle_manifest.fold(F.col("copy"), F.col("proof")))
    return checked.select(
        F.col("id").alias("doc_id"),
        *("leaf", "subroot", "root"),
        merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How two tokenizers' tokens overlap in each document, and how common its linked id pairs are in the corpus."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    texts = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = token_alignment.align(texts, tokenizer_folder).withColumn("groups_sha256", groups).drop("groups")
    counted = token_alignment.count_links(aligned, fresh_work_dir(spark, "alignment"), token_alignment.vocabulary_size(tokenizer_folder))
    return counted.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def stored_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The documents' place and token ids as read back from the token files that they were written to."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    texts = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    files = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(texts, files, os.path.join(tokenizer_folder, "word_bpe_49k.json"))
    return token_files.read_token_files(spark, files).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def _labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return _table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col(label).alias("label"))


def quality_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether fixed limits and the learned decision list keep it."""
    documents = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    sample = labelled_sample(documents, _labels(spark, folder, "quality"), TRAINING_DOCUMENTS)
    rules = learn_decision_list(*training_rows(count_text(sample, "id", "label")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = count_text(documents, "id").withColumn("base_failed", failed)
    return counted.select(
        F.col("id").alias("doc_id"),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        (~F.col("base_failed") & keep_expression(rules, ratios())).alias("kept"),
    )


def _quality_model(documents: DataFrame, folder: str) -> RuleEnsemble:
    """Learned from the labels in ``folder``, without the held-out third of them."""
    labels = _labels(documents.sparkSession, folder, "quality").where(fold(F.col("id"), 3) != 1)
    sample = labelled_sample(documents.select(F.col("doc_id").alias("id"), "text"), labels, TRAINING_DOCUMENTS)
    return learn_rule_ensemble(*training_rows(count_text(sample, "id", "label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned without the held-out third of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    score = _quality_model(documents, folder).score(ratios())
    scored = count_text(documents, "doc_id").select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without a held-out quarter of the documents."""
    documents = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", "lang")
    held_out = fold(F.col("id"), 4) == 2
    dictionaries = language_id.learn_dictionaries(documents.where(~held_out))
    found = language_id.identify(documents, dictionaries)
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned without the held-out quarter of the labels."""
    documents = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = fold(F.col("id"), 4) == 2
    labels = _labels(spark, folder, "toxic").where(~held_out)
    sample = labelled_sample(documents.where("text is not null"), labels, TOXIC_TRAINING_DOCUMENTS).orderBy(*sample_order()).select("text", "label").collect()
    model = toxicity.learn_toxicity([r["text"] for r in sample], [r["label"] for r in sample])
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def keep_good_quality(documents: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts, in their own columns."""
    score = _quality_model(documents, folder).score(ratios())
    # The documents' own columns stay apart from the counts, which may have the same names.
    scored = documents.select(F.struct("*").alias("_document"), text_counts("text").alias("_counts")).select("_document", "_counts.*")
    return scored.where(score >= 0.5).select("_document.*")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, and those without an id."""
    return documents.join(_grouped(documents).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents without passages that an earlier one has; a text that loses everything goes.

    ``n_chars``, where there is such a column, counts the text that is left.
    """
    # Only id and text go through the operator, so that it adds nothing to columns of the same names.
    named = documents.select("doc_id", "text", F.struct("*").alias("_document"))
    cleaned = repeated_passages.remove_repeated_passages(named).where("removed_spans = 0 or trim(text) != ''")
    changed = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("removed_spans") > 0, F.length("text")).otherwise(F.col("_document.n_chars"))
    return cleaned.select(*(changed.get(c, F.col("_document")[c]).alias(c) for c in documents.columns))


def drop_contaminated(documents: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no window of a benchmark item."""
    return documents.join(_contamination(documents, folder).where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
