"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents: sharding, removal of
repeated passages, benchmark decontamination, quality rules and classifiers,
toxicity scoring, packing into sequences, near-duplicate grouping, URL filters,
language identification, Merkle manifests, alignment of tokenizers and binary
token files. ``queries`` applies them to a folder of tables.
"""
