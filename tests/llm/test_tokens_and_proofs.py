"""Merkle manifests, token alignment and token files against plain computations."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logbeam.llm import merkle_manifest, queries, token_alignment, token_files

# Made up for the test: odd separators, special tokens as text, characters that a vocabulary lacks.
ODD_TEXTS = [
    (-1, None),
    (-2, ""),
    (-3, "A\r\nB ;\r x's I'LL don't"),
    (-4, "x\x1cy  z 　 q\xa0w ΑΣ ΟΔΟΣ İx"),
    (-5, "a ▁ literal"),
    (-6, "<|endoftext|> <s> a<|startoftext|>b"),
    (-7, " \n\n  lead  and trail \t"),
    (-8, "🙂 é é ﻿ x\x00y ́a"),
    (None, "no id"),
    (-9, "word " * 120_000),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id AS id", "text")
    return documents.unionByName(spark.createDataFrame(ODD_TEXTS, "id long, text string"))


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        found.append(nodes)
    return found


def siblings(tree: list[list[str]], i: int) -> list[str]:
    path = []
    for level in tree[:-1]:
        first = i // 3 * 3
        path += [node for k, node in enumerate(level[first : first + 3], first) if k != i]
        i //= 3
    return path


def plain_manifest(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for id, group, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups[group].append((id, leaf))
    trees = [levels([leaf for _, leaf in members]) for members in groups.values()]
    top = levels([tree[-1][0] for tree in trees])
    return {
        id: (tree[-1][0], top[-1][0], sha("".join(siblings(tree, i) + siblings(top, n))))
        for n, (tree, members) in enumerate(zip(trees, groups.values()))
        for i, (id, _) in enumerate(members)
    }


@pytest.mark.parametrize("rows", [0, 1, 2, 900])
def test_proofs_match_plain_trees(spark, folder, rows):
    rng = random.Random(rows)
    leaves = [(i, rng.choice(["hot", "hot", "hot", "é", "", None, f"g{i}"]), sha(str(i))) for i in range(rows)]
    rng.shuffle(leaves)
    frame = spark.createDataFrame(leaves, "id long, group string, leaf string").repartition(4)
    proven = merkle_manifest.prove(frame, folder).withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("proof")))
    found = proven.withColumn("proof", merkle_manifest.proof_digest(F.col("proof"))).collect()
    assert {r.id: (r.subroot, r.root, r.proof) for r in found} == plain_manifest(leaves)
    assert all(r.folded == r.root for r in found) and len(found) == rows


def test_manifest_finds_documents_that_changed(spark, tmp_path):
    rows = [(1, "a\nb", None, "s", 3), (2, "a\nb", "en", "s", 3), (3, None, "en", None, None), (4, "plain", "en", "é", 5), (5, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.proven_documents(spark, str(tmp_path)).collect()}
    assert found[1].leaf == sha("1:11:s-1:33:a\nb") and found[3].leaf == sha("1:3-2:en--") and found[4].leaf == sha("1:42:é2:en1:55:plain")
    changed = {i for i, text, *_ in rows if zlib.crc32(str(i).encode()) % 2 == 0 and text and "\n" in text}
    assert {i for i, r in found.items() if not r.verified} == changed


def _bytes_of_characters() -> dict[str, int]:
    """The characters by which the byte-level vocabulary writes bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    at, found = 0, []
    for id, token in tokens:
        found.append((at, at + len(token), id))
        at += len(token)
    return found


def test_alignment_matches_brute_force(texts, folder, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer

    a_side = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    byte = _bytes_of_characters()
    plain, holders = {}, Counter()
    for id, text in texts.collect():
        a = [(i, bytes(byte[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + (text or "")).ids] if text else []
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text or "")]
        if not text or b"".join(t for _, t in b) != (" " + text).encode():
            a = b = []
        a, b, links, groups, i, j = _spans(a), _spans(b), [], [], 0, 0
        group = ([], [])
        while i < len(a) and j < len(b):
            links.append((a[i][2], b[j][2]))
            a_end, b_end = a[i][1], b[j][1]
            if a_end <= b_end:
                group[0].append(str(a[i][2]))
                i += 1
            if b_end <= a_end:
                group[1].append(str(b[j][2]))
                j += 1
            if a_end == b_end:
                groups.append("|".join(map(",".join, group)))
                group = ([], [])
        plain[id] = (len(a), len(b), groups, links)
        holders.update(set(links))
    best = defaultdict(int)
    for (a, _), count in holders.items():
        best[a] = max(best[a], count)
    aligned = token_alignment.align(texts, tokenizers)
    found = token_alignment.count_links(aligned, folder, token_alignment.vocabulary_size(tokenizers)).collect()
    assert len(found) == len(plain)
    for r in found:
        n_a, n_b, groups, links = plain[r.id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, len(groups), len(links), ";".join(groups))
        assert (r.n_best, r.count_sum) == (sum(holders[k] == best[k[0]] for k in links), sum(holders[k] for k in links))


def test_alignment_of_an_empty_table(texts, folder, tokenizers):
    assert token_alignment.count_links(token_alignment.align(texts.limit(0), tokenizers), folder, 10).collect() == []


@settings(deadline=None, max_examples=60)
@given(st.lists(st.one_of(st.integers(0, 2000), st.integers(0, 2**64 - 1)), max_size=700))
def test_elias_fano_gives_back_any_rising_sequence(values):
    values = sorted(values)
    packed = token_files.EliasFano.pack(np.array(values, np.uint64))
    found = token_files.EliasFano(memoryview(packed + b"more"))
    assert found.size == len(packed)
    assert found.values().tolist() == values == [found[i] for i in range(len(found))]


def test_token_files_give_back_what_the_tokenizer_gave(spark, texts, folder, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(texts.repartition(5), folder, path, file_bytes=30_000)
    found = {r.id: r for r in token_files.read_token_files(spark, folder).collect()}
    start = 0
    for id, text in sorted(texts.collect(), key=lambda r: (r.id is not None, r.id or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[id].start, np.frombuffer(found[id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    names = [f"{folder}/{name}" for name in os.listdir(folder) if name.startswith("part")]
    files = sorted(map(token_files.TokenFile.open, names), key=lambda file: (file.part, file.number))
    assert len(files) > 5 and sum(file.tokens for file in files) == start
    assert files[0].ids[:2] == [None, -9] and files[-1][len(files[-1]) - 1].tolist() == np.frombuffer(found[files[-1].ids[-1]].ids, "<u4").tolist()


def test_token_files_of_an_empty_table(spark, texts, folder, tokenizers):
    token_files.write_token_files(texts.limit(0), folder, f"{tokenizers}/word_bpe_49k.json")
    assert token_files.read_token_files(spark, folder).collect() == []
