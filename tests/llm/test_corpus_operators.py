"""The corpus operators on small made-up texts, against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logbeam.llm import benchmark_index, language_id, near_duplicates, packing, queries, repeated_passages, sharding, toxicity, url_filter
from logbeam.llm.components import connected_components
from logbeam.llm.decision_list import covers, learn_decision_list
from logbeam.llm.recurrent import WindowNetwork
from logbeam.llm.rule_ensemble import learn_rule_ensemble
from logbeam.llm.text_statistics import count_text
from logbeam.llm.wordarrays import blocks

WORDS = [a + b + c for a in ("ba", "ko", "ti", "lu") for b in ("ra", "ne", "so") for c in ("m", "st", "l", "nd", "é")]
ODD = [(90, None), (91, ""), (92, " \n\t "), (93, "one"), (None, "a text without an id"), (94, "x " * 3000)]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.15 else "") for _ in range(n))


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "work")


def frame(spark, rows, schema="id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_words_match_regular_expression():
    texts = ["", None, " a  b", "A\tb\nC", "é è", "b"] * 3
    for size in (1, 6, 1 << 19):
        for block in blocks(pa.array(texts), size):
            words = block.words(lower=True)
            for i in range(len(block)):
                found = [block.data[words.starts[k] : words.ends[k]].tobytes().decode() for k in range(words.first[i], words.first[i + 1])]
                assert found == re.findall(r"[^\x20\x09-\x0D]+", texts[block.row + i] or "")


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(frame(spark, links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


def test_near_duplicates_match_brute_force(spark, folder):
    texts = {i: prose(i, 60) for i in range(12)}
    texts |= {20 + i: texts[i].replace(texts[i].split()[30], "changed", 1) for i in range(6)}
    texts |= {40 + i: texts[3] for i in range(9)} | {60: texts[3].upper().replace("É", "é"), 61: "one", 62: "ONE"}
    rows = [*texts.items(), *(r for r in ODD if r[0] not in (93, None)), (95, "one two")]
    found = {r["id"]: r["component"] for r in near_duplicates.group_near_duplicates(frame(spark, rows), folder).collect()}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert found == root


def test_repeated_passage_stays_once(spark):
    passage = "Bara kost tinem lusol. " + prose(77, 60) + "."
    rows = [(1, prose(1, 80) + " " + passage), (2, prose(2, 30) + " " + passage + " " + prose(3, 30)), (3, prose(4, 90)), *ODD]
    documents = frame(spark, [(i, t, 5) for i, t in rows], "doc_id long, text string, at int")
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(documents).collect()}
    assert found[1]["text"] == rows[0][1] and found[3]["text"] == rows[2][1] and found[90]["text"] is None
    middle = " ".join(passage.split()[10:50])
    assert middle in found[1]["text"] and middle not in found[2]["text"]
    assert found[2]["text"].startswith(rows[1][1][:100]) and found[2]["text"].endswith(rows[1][1][-100:])
    assert len(found) == len(rows) and found[2]["at"] == 5


@pytest.mark.parametrize("sentence", [1000, 25])
def test_shared_runs_of_51_words_are_found_wherever_they_start(spark, sentence):
    def plain(seed, n):
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(WORDS) + ("." if k % sentence == sentence - 1 else "") for k in range(n))

    passages = [plain(i, 51) for i in range(100)]
    rows = [(i, f"{plain(1000 + i, 20 + i % 9)} {p} {plain(2000 + i, 30)}") for i, p in enumerate(passages)]
    rows += [(500 + i, f"{plain(3000 + i, 40 - i % 7)} {p} {plain(4000 + i, 30)}") for i, p in enumerate(passages)]
    found = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(frame(spark, rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        lost = len(text.split()) - len(found[i].split())
        assert lost == 0 if i < 500 else 20 <= lost <= 51


def test_first_copy_of_a_repeated_word_stays(spark):
    rows = [(1, "x " * 3000), (2, prose(1, 40))]
    found = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(frame(spark, rows, "doc_id long, text string")).collect()}
    assert found == {1: "x " * 20, 2: rows[1][1]}


def test_contamination_counts_words_inside_windows(spark, folder):
    item = prose(5, 25)
    documents = frame(spark, [(1, prose(6, 30) + " " + item), (2, " ".join(item.upper().replace("É", "é").split()[4:16])), (3, prose(7, 200)), (4, "just this"), *ODD])
    items = frame(spark, [("q1", item), ("q2", "Just, this!"), ("q3", None), ("q4", "...")], "item string, text string")
    found = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_index.contamination_report(documents, items, folder).collect()}
    assert found[1] == (55, 25, ["q1"]) and found[2] == (12, 12, ["q1"]) and found[4] == (2, 2, ["q2"])
    assert found[3] == (200, 0, []) and found[90] == (0, 0, []) and len(found) == 10


def test_near_phrases_allow_words_off_their_place(spark, folder):
    # The fourth text ends before "delta", with which the fifth begins.
    texts = ["alpha beta very gamma delta", "alpha beta gamma delta", "delta gamma beta", "alpha beta gamma", "delta"]
    documents = frame(spark, list(enumerate(texts)))
    items = frame(spark, [(7, "alpha beta gamma delta")], "item long, text string")
    index = benchmark_index.build_index(documents.coalesce(1), items, folder + "/index")
    exact = benchmark_index.find_phrases(index, items, folder + "/exact", 4)
    near = benchmark_index.find_phrases(index, items, folder + "/near", 4, slack=1)
    assert exact.count() == 1 and near.count() == 2


def test_packed_ids_round_trip(spark, folder):
    from tokenizers import Tokenizer

    tokenizers = os.environ["TOKENIZER_DIR"]
    rows = [(i, prose(i, 40 * i)) for i in range(1, 9)] + [(20, "a\x1cb  c\n\n d<|endoftext|>e"), (21, "don't\u00a0stop"), *ODD]
    pieces = packing.pack(frame(spark, rows), folder, tokenizers, length=64)
    whole = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    by_id: dict = {}
    for r in sorted(pieces.collect(), key=lambda r: r["start"]):
        by_id.setdefault(r["id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert by_id == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    sizes = sorted(len(r["ids"]) // 4 for r in packing.training_sequences(pieces).collect())
    assert set(sizes[1:]) == {64} and sum(sizes) == sum(map(len, by_id.values()))


def test_corpus_ends_in_training_sequences(spark, folder):
    from tokenizers import Tokenizer

    rows = [(i, prose(i, 700)) for i in range(4)]
    corpus_pipeline.packed(spark, frame(spark, rows, "doc_id long, text string"), folder).write.parquet(folder)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    stored = packing.training_sequences(spark.read.parquet(folder)).orderBy("sequence").collect()
    ids = np.frombuffer(b"".join(r["ids"] for r in stored), "<u4").tolist()
    expected = [[*whole.encode(t, add_special_tokens=False).ids, 1] for _, t in rows]
    assert len(stored) > 1 and ids == sum(expected, [])


def test_slot_map_balances_and_moves_little(spark, folder):
    sizes = tuple(random.Random(1).randrange(50, 150) for _ in range(1024))
    loads = sharding.SlotLoads((1,) * 1024, sizes)
    first = sharding.SlotMap.balanced(loads, 8)
    grown = first.rebalanced(loads, 9)
    moved = [s for s, (a, b) in enumerate(zip(first.owners, grown.owners, strict=True)) if a != b]
    totals = [sum(z for z, o in zip(sizes, grown.owners, strict=True) if o == s) for s in range(9)]
    assert max(totals) < 1.1 * min(totals) and len(moved) < 1024 / 6 and grown.version == 2
    grown.save(spark, folder)
    assert sharding.SlotMap.load(spark, folder, 2) == grown


def test_url_rules_match_plain_rules(spark, folder):
    rules = {"org/": "allow", "a.org/x": "block", "com/de/": "block"}
    urls = ["http://a.org/xy", "https://B.a.org/x?q", "http://a.org/", "http://ba.org/x", "http://c.com/de/1", "http://c.com/de", "http://bad.net/1", "no url", None, "x://", "http://a.org?x=/x"]
    urls += ["http://bad.net", "https://www.BAD.net?x=1", "http://bad.net#top", "http://notbad.net", "http://c.com/de/", "http://spam.org", "http://spam.org/1"]
    expected = ["block", "block", "allow", "allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    expected += ["block", "block", "block", "allow", "block", "block", "allow"]
    pages = frame(spark, list(enumerate(urls)), "id long, url string")
    judged = url_filter.compile_rules(pages, rules, frame(spark, [("bad.net/",), ("spam.org/",)], "key string"), folder).judge(pages)
    assert [r["verdict"] for r in judged.orderBy("id").collect()] == expected


def test_cascade_is_exact_on_its_universe(spark, folder):
    spark.range(5000).selectExpr("cast(id as string) as key").write.parquet(folder)
    universe = spark.read.parquet(folder)
    cascade = url_filter.build_cascade(universe.where("key % 7 = 0"), universe)
    wrong = universe.where(cascade.contains(universe["key"]) != (universe["key"] % 7 == 0))
    assert wrong.count() == 0 and len(cascade.levels) > 1


def test_cascade_holds_long_lists(spark, folder):
    spark.range(60_000).selectExpr("concat('site', id, '.net/') as key", "id % 3 = 0 as listed").write.parquet(folder)
    universe = spark.read.parquet(folder)
    cascade = url_filter.build_cascade(universe.where("listed").select("key"), universe.select("key"))
    assert universe.where(cascade.contains(universe["key"]) != universe["listed"]).count() == 0
    assert sum(len(level.bits) for level in cascade.levels) < 2 * 20_000
    assert spark.range(1).select(cascade.contains(F.lit(None).cast("string"))).first()[0] is None


def test_unwanted_hosts_of_the_pages_are_blocked(spark, folder):
    urls = ["http://casino-win.example.net/x", "http://m.free-bets.net", "http://alphabets.net/", "http://adsorb.example.net/casino", "http://casino.example.org/", None]
    frame(spark, list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    verdicts = {r.page_id: r.verdict for r in queries.judged_urls(spark, folder).collect()}
    assert [verdicts[i] for i in range(len(urls))] == ["block", "block", "allow", "allow", "allow", "allow"]


def test_text_counts_match_brute_force(spark):
    repeated = " ".join(WORDS[:9])
    rows = [(1, f"{repeated} x {repeated}\nsame line\nsame line\n\n\n### a|b"), (2, "UP UP up!? 12"), *ODD]
    for r in count_text(frame(spark, rows), "id").collect():
        text = dict(rows)[r["id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(r)[1:6] == expected


def test_rule_learners_find_a_planted_rule():
    values = np.random.default_rng(0).random((3000, 3))
    good = ~((values[:, 0] > 0.7) & (values[:, 1] <= 0.4))
    names = ["a", "b", "c"]
    rejected = np.any([covers(r, values, names) for r in learn_decision_list(values, good, names)], axis=0)
    assert (rejected == ~good).mean() > 0.97
    model = learn_rule_ensemble(values, good, names)
    total = model.intercept + sum(w * covers(r, values, names) for r, w in model.rules)
    assert ((total > 0) == good).mean() > 0.97
    assert learn_decision_list(values[:0], good[:0], names) == [] and learn_rule_ensemble(values[:0], good[:0], names).rules == []


def test_network_gradient():
    network, rng = WindowNetwork.fresh(3, 4, 1), np.random.default_rng(0)
    x, y = rng.normal(size=(6, 3, 5)).astype(np.float32), np.array([0, 1, 1, 0, 1], np.float32)

    def loss():
        logit = network.logits(x).astype(float)
        return np.mean(np.log1p(np.exp(logit)) - y * logit)

    found = network.gradient(x, y)
    for name, weights in network.parameters.items():
        at = tuple(0 for _ in weights.shape)
        kept = weights[at]
        weights[at] = kept + 0.01
        above = loss()
        weights[at] = kept - 0.01
        assert found[name][at] == pytest.approx((above - loss()) / 0.02, abs=1e-4)
        weights[at] = kept


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand in for real ones.
    def text(i):
        words = prose(i, 90).split()
        return " ".join([*words[:40], f"zork{WORDS[i % 30]}", *words[40:], "zorkel"]) if i % 3 == 0 else " ".join(words)

    model = toxicity.learn_toxicity([text(i) for i in range(300)], np.array([i % 3 == 0 for i in range(300)]), steps=200)
    documents = frame(spark, [(i, text(i)) for i in range(300, 400)] + ODD[:3])
    scores = {r["id"]: r["score"] for r in toxicity.score_toxicity(documents, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 3 == 0) for i in range(300, 400)]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())


def test_languages_by_compression(spark):
    def text(i):
        return prose(i, 50) if i % 2 else " ".join(w[::-1] for w in prose(i, 50).split())

    rows = [(i, text(i), ("left", "right")[i % 2]) for i in range(120)]
    dictionaries = language_id.learn_dictionaries(frame(spark, rows[:80], "id long, text string, lang string"))
    documents = frame(spark, [r[:2] for r in rows[80:]] + [(900, None), (901, "12 !?")])
    found = {r["id"]: r["lang"] for r in language_id.identify(documents, dictionaries).collect()}
    assert found.pop(900) == found.pop(901) == "und"
    assert np.mean([lang == ("left", "right")[i % 2] for i, lang in found.items()]) > 0.95


def test_empty_tables(spark, folder):
    empty, items = frame(spark, []), frame(spark, [], "item long, text string")
    assert near_duplicates.group_near_duplicates(empty, folder + "/1").count() == 0
    assert repeated_passages.remove_repeated_passages(empty, id="id").count() == 0
    assert benchmark_index.contamination_report(empty, items, folder + "/3").count() == 0
    assert packing.pack(empty, folder + "/4", os.environ["TOKENIZER_DIR"]).count() == 0
    assert language_id.identify(empty, {}).count() == 0 and count_text(empty, "id").count() == 0
