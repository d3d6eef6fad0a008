"""The corpus operators on small rows made up for the tests, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import (bpe, language, mixing, parity_join, pii, quality_rules, repeats, sharding, syncmers,
                           token_scan)
from meterflow.session import materialize, shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n: int = 60) -> list[str | None]:
    """Invented texts: plain ones, copies with one word changed, empty, null and odd ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeäß", k=rng.randint(2, 8))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(n)]
    for i in range(0, n, 4):
        changed = texts[i].split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    return [*texts, texts[0], texts[0], None, "", " \n ", "One", "ab " * 300, "x" * 700, "two words", "😀 é"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs"))
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "here") for i, t in enumerate(made_up_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def table(spark, docs):
    return spark.read.parquet(f"{docs}/documents.parquet")


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory, table):
    path = str(tmp_path_factory.mktemp("none"))
    table.filter("false").write.parquet(f"{path}/documents.parquet")
    return path


def test_shards_hold_equal_bytes_without_gaps(spark, docs):
    rows = sharding.shard_documents(spark, docs).collect()
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(loads) - min(loads) <= max(r["size"] for r in rows)
    for s in range(8):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_seats_follow_the_highest_quotients():
    rng = random.Random(1)
    for _ in range(50):
        targets = [rng.uniform(0, 100) for _ in range(6)]
        seats = rng.randint(0, 60)
        quotients = sorted(((t / (2 * k + 1), i) for i, t in enumerate(targets) for k in range(seats)), reverse=True)
        want = [sum(i == j for _, j in quotients[:seats]) for i in range(6)]
        assert mixing.sainte_lague(targets, seats, [10**6] * 6) == want


def test_mix_comes_near_its_targets(spark, docs, table):
    rows = mixing.mix_documents(spark, docs).collect()
    assert all(r.taken <= 3 * r["size"] for r in rows)
    for source in {(r.target, r.source_size) for r in rows}:
        assert abs(sum(r.taken for r in rows if (r.target, r.source_size) == source) - source[0]) <= 64
    assert sum(r.taken for r in rows) == mixing.mixed_documents(table).agg(
        F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]


def test_long_texts_encode_as_a_whole(spark, table):
    codec = bpe.Codec(spark, chunk_chars=150, overlap_chars=40)
    with open(bpe.ranks_path(), "rb") as f:
        whole = bpe.Encoder(f.read()).bpe
    encoded = codec.encode(table.select("doc_id", "text"))
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert got == {r.doc_id: whole.encode_ordinary(r.text or "") for r in table.collect()}
    back = {r.doc_id: bytes(r.bytes).decode() for r in codec.decode(encoded).collect()}
    assert back == {r.doc_id: r.text or "" for r in table.collect()}


def test_scan_counts_what_was_encoded(spark, docs, table, tmp_path):
    token_scan.write_token_files(table, f"{tmp_path}/t", docs_per_file=20)
    rows = token_scan.scan_token_files(spark, f"{tmp_path}/t", block_tokens=16).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(r.n_tokens for r in bpe.encode_corpus(spark, docs).collect())


def shingles(text: str | None, width: int) -> frozenset:
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))) if w else frozenset()


def test_groups_follow_all_links(table):
    rows = sorted(table.collect(), key=lambda r: r.doc_id)
    sets = [shingles(r.text, 3) for r in rows]
    lowest = list(range(len(rows)))
    for _ in range(4):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in parity_join.near_duplicates(table, 3, 90).collect()}
    assert got == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_least_similarity_share_a_key(percent):
    """Sizes on both sides of the limit on filed parts, the difference in one set or in both."""
    draw = np.random.default_rng(3)

    def keys(s):
        return set(np.concatenate([parity_join.sketch_keys(np.sort(s), *p) for p in parity_join.size_bands(len(s), percent)]))

    for n in (20, 90, 250, 1000, 6000) * 40:
        whole = draw.integers(0, 1 << 64, n, np.uint64)
        differing = (100 - percent) * n // 100
        cut = int(draw.integers(0, differing + 1))
        assert keys(whole[cut:]) & keys(whole[:n - differing + cut])


def test_repeated_strings_are_cut(table):
    seen, want = set(), {}
    for r in sorted(table.collect(), key=lambda r: r.doc_id):
        text = (r.text or "").encode()
        gone = set()
        for p in range(len(text) - 99):
            if text[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(text[p:p + 100])
        want[r.doc_id] = (len(gone), bytes(b for i, b in enumerate(text) if i not in gone))
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(table).collect()} == want


def test_stretches_do_not_stay_beside_the_ranges_found(spark):
    folder = Path(shared_dir(spark).removeprefix("file:")) / "meterflow"
    before = set(folder.glob("*_pieces/*"))
    table = spark.createDataFrame(enumerate(made_up_texts(8)), "doc_id long, text string")
    kept = repeats.remove_repeats(table)
    assert set(folder.glob("*_pieces/*")) == before and any(folder.glob("repeat_ranges/*"))
    assert kept.agg(F.sum("n_removed")).first()[0] > 0


def test_rows_with_equal_id_and_text_are_one_document(spark):
    text = made_up_texts(1)[0]
    rows = [(1, text), (1, text), (2, text[:150] + "!" + text[151:])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed > 0) for r in got) == [(1, False), (1, False), (2, True)]


def test_only_repeated_stretches_are_written(spark, monkeypatch):
    written = {}

    def counted(df, job):
        made = materialize(df, job)
        written[job] = made.filter("doc_id = 2").count() if job == "repeat_pieces" else None
        return made

    monkeypatch.setattr(repeats, "materialize", counted)
    rng = random.Random(5)
    # Made-up letters. The last text shares no string with the others.
    copied, alone = ("".join(rng.choices("abcdefgh", k=1_500_000)) for _ in range(2))
    table = spark.createDataFrame(enumerate([copied, copied, alone]), "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(table).orderBy("doc_id").collect()] == [0, len(copied), 0]
    assert written["repeat_pieces"] < 100


def test_a_rule_is_learned_and_leaves_good_texts():
    rng = random.Random(2)
    examples = [({"a": rng.random(), "b": rng.random()}, False) for _ in range(600)]
    examples = [(x, x["a"] > 0.7 and x["b"] < 0.5) for x, _ in examples]
    rules = quality_rules.learn_rules(examples)
    wrong = sum(any(quality_rules._holds(r, x) for r in rules) != bad for x, bad in examples)
    assert rules and wrong < 20


def test_personal_data_is_redacted(spark):
    # Invented addresses and numbers.
    text = "mail a.b@example.com or +1 (555) 010-9999, 10.0.0.300 10.0.0.30 card 4111 1111 1111 1111"
    rows = [(1, text), (2, None), (3, "")]
    got = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "mail [EMAIL] or [PHONE], 10.0.0.300 [IP] card [CARD]", 2: None, 3: ""}


def test_fingerprints_match_where_texts_do(spark, docs, table):
    rows = {r.doc_id: r for r in syncmers.fingerprint_documents(spark, docs).collect()}
    ordered = sorted(table.collect(), key=lambda r: -r.doc_id)
    for r, after in zip(ordered, ordered[1:] + ordered[:1]):
        text, other = r.text or "", after.text or ""
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert rows[r.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[len(made_up_texts()) - 10].fingerprint


def test_language_is_told_from_held_out_texts():
    rng = random.Random(4)
    speak = lambda sounds: " ".join("".join(rng.choices(sounds, k=3)) for _ in range(40))
    texts = [speak(["ka", "to", "mi"] if i % 2 else ["sch", "ung", "ei"]) for i in range(200)]
    names, weights = language.fit_kernel(texts[:100], [str(i % 2) for i in range(100)], landmarks=30)
    got = (language.presences(texts[100:]) @ weights).argmax(axis=1)
    assert [names[g] for g in got] == [str(i % 2) for i in range(100)]


def test_rare_languages_are_learned_and_copies_count_once(spark):
    rng = random.Random(5)
    # Invented languages: one with many texts and one text copied 300 times, one with three texts.
    speak = lambda sounds: " ".join("".join(rng.choices(sounds, k=3)) for _ in range(40))
    common, rare = ["ka", "to", "mi"], ["sch", "ung", "ei"]
    rows = [(speak(common), "common") for _ in range(400)] + [(speak(common), "common")] * 300
    rows += [(speak(rare), "rare") for _ in range(3)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    texts, langs = language.training_sample(docs, F.lit(True), rows=200)
    assert len(texts) == len(set(texts)) == 200 and langs.count("rare") == 3 and "rare" in langs[:2]
    names, weights = language.fit_kernel(texts, langs, landmarks=30)
    got = (language.presences([speak(rare) for _ in range(20)]) @ weights).argmax(axis=1)
    assert {names[g] for g in got} == {"rare"}


def test_short_near_copies_share_anchors(spark):
    pairs = [("the red fox ran home", "the red fox ran away"), ("good morning to you", "good evening to you"),
             ("今天天气很好我们去公园散步吧", "今天天气很好我们去学校上课吧"), ("a" * 40, "a" * 20 + "z" * 20)]
    far = [("the red fox ran home", "good morning to you"), ("", "good morning to you"), ("one", "two")]
    rows = syncmers.with_anchors(syncmers.with_anchors(
        spark.createDataFrame(pairs + far, "a string, b string"), "a", "x"), "b", "y").select(
        syncmers.likeness("x", "y")).collect()
    assert all(r[0] > 0 for r in rows[:len(pairs)]) and all(r[0] == 0 for r in rows[len(pairs):])


@pytest.mark.parametrize("query", [
    sharding.shard_documents, mixing.mix_documents, bpe.encode_corpus, token_scan.count_corpus_tokens,
    parity_join.join_near_duplicates, repeats.remove_corpus_repeats, pii.find_personal_data,
    syncmers.fingerprint_documents])
def test_an_empty_corpus_gives_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_a_source_without_words_gives_nothing(spark):
    rows = [(1, " ".join(["word"] * 64), "a", 5), (2, "", "b", 6), (3, None, "b", 7), (4, " \n", None, 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, start int")
    got = mixing.mix_records(table.select("doc_id", "start", *mixing._measures())).collect()
    assert {r.doc_id: (r.taken, r.start) for r in got} == {1: (64, 5), 2: (0, 6), 3: (0, 7), 4: (0, 8)}
    assert [tuple(r) for r in mixing.mixed_documents(table).collect()] == [rows[0]]
