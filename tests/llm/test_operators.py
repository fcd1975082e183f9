"""Corpus operators against brute force, exact round trips and held-out texts, on small odd rows.

All texts, chat turns and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stageflow.llm import (chat_format, exact_dedup, mixing, packing, queries, secret_scan, simhash, token_counts, toxicity,
                           vector_search, window_dedup)

SCHEMA = "doc_id long, text string, source string, n_chars long, digest string, bits long, target long, _id long, _score long, doc long"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents, with extra columns named like the operators' own."""
    rng = random.Random(3)
    words = ["river", "stone", "Wind,", "light", "açaí", "don't", "x", "1234", "über", "日本語", "tree.\nNext"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 60, 300]))) for _ in range(40)]
    texts += [None, "", "  ", "a \n \n b   c ", texts[3], texts[3].replace(" ", "\t"), texts[5] + " end", "y" * 5000,
              "<|endoftext|> in  text", " ".join(texts[:12]), " 　 odd\x1c spaces \r\n"]
    rows = [(i, t, [None, "b", "a"][i % 3], len(t or ""), "d", 0, 1, 0, 0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, "no id", "a", 5, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_dedup_keeps_longest_then_first_and_remembers(spark, docs, empty, scratch):
    index = exact_dedup.open_index(spark, os.path.join(scratch, "index"), 4)
    got = exact_dedup.deduplicate(docs, index, 4).collect()
    plain = lambda t: re.sub(r"[\x20\x09-\x0d]", "", t or "")
    groups = {}
    for r in docs.collect():
        groups.setdefault(hashlib.sha256(plain(r.text).encode()).hexdigest(), []).append(r)
    assert len(got) == docs.count() and sum(r.kept for r in got) == len(groups)
    for r in got:
        best = min(groups[r.text_sha256], key=lambda d: (-len(d.text or ""), d.doc_id is None, d.doc_id))
        assert (r.keep_id, r.group_size) == (best.doc_id, len(groups[r.text_sha256]))
    later = spark.createDataFrame([(900, docs.first().text), (901, "never seen before")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in exact_dedup.deduplicate(later, index, 4).collect()} == {900: False, 901: True}
    again = spark.createDataFrame([(None, "no id"), (None, "new, without an id")], "doc_id long, text string")
    assert {r.text_sha256: r.kept for r in exact_dedup.deduplicate(again, index, 4).collect()} == {
        hashlib.sha256(t.encode()).hexdigest(): new for t, new in (("noid", False), ("new,withoutanid", True))}
    kept = exact_dedup.kept_documents(docs, exact_dedup.deduplicate(docs, index, 4))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.deduplicate(empty, index, 4).count() == 0


def test_mix_comes_near_its_targets(docs, empty):
    mix = mixing.mix_sources(docs, block_words=4).withColumn("taken", mixing.words_taken())
    rows = mix.collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert rows == mixing.mix_sources(docs, block_words=4).withColumn("taken", mixing.words_taken()).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1e-6
    unique = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    mix = mixing.mix_sources(unique)
    texts = mixing.mixed_texts(unique, mix)
    words = texts.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == mix.agg(F.sum(mixing.words_taken())).first()[0] and texts.columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_a_mix_cuts_one_document_at_most_of_each_source(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(50)), "large" if i < 60 else "small") for i in range(80)]
    own = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(own, weights=(1,), share=0.8)
    texts = {}
    for r in mixing.mixed_texts(own, mix).collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    taken = {r.doc_id: r.taken for r in mix.select("doc_id", mixing.words_taken().alias("taken")).collect()}
    assert 0 < sum(taken[i] for i in range(60)) < 60 * 50
    for part in (rows[:60], rows[60:]):
        assert sum(taken[i] % 50 > 0 for i, _, _ in part) <= 1
    for i, text, _ in rows:
        assert all(text.startswith(copy.strip()) for copy in texts.get(i, []))


def test_a_text_taken_twice_gives_two_rows(spark):
    rows = [(i, f"a{i} b{i} c{i}", "s", "x", 5) for i in range(6)]
    own = spark.createDataFrame(rows, "doc_id long, text string, source string, _id string, n_chars int")
    mix = mixing.mix_sources(own, weights=(1,), share=2, block_words=3)
    got = mixing.mixed_texts(own, mix)
    assert got.columns == own.columns
    assert Counter((r.doc_id, r.text, r["_id"], r.n_chars) for r in got.collect()) == Counter({(i, t, "x", 8): 2 for i, t, *_ in rows})


def test_a_mix_keeps_texts_without_an_id_apart(spark):
    rows = [(None, " ".join(f"w{i}_{k}" for k in range(50)), "a") for i in range(40)]
    own = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(own, share=0.5)
    words = mixing.mixed_texts(own, mix).agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == 63 * 16  # blocks nearest to half of 2000 words


def test_seats_follow_the_highest_quotients(spark):
    votes, seats = [7, 53, 24, 16, 1, 999], 97
    parties = spark.createDataFrame([(i, float(v), seats) for i, v in enumerate(votes)], "party int, votes double, seats long")
    got = {r.party: r.won for r in mixing.apportion(parties, "votes", "seats", [], "won").collect()}
    want = Counter(i for _, i in sorted(((-v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(seats)))[:seats])
    assert got == {i: want[i] for i in range(len(votes))}


def test_near_duplicate_groups_equal_brute_force(docs, empty):
    rows = simhash.near_duplicates(docs, shard_size=8).collect()
    prints = [np.int64(r.bits).view(np.uint64) for r in rows]
    root = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(len(rows)):
                if np.bitwise_count(prints[i] ^ prints[j]) <= 3 and root[j] > root[i]:
                    root[j], changed = root[i], True
    for i, r in enumerate(rows):
        assert r.component_id == min((rows[j].doc_id for j in range(len(rows)) if root[j] == root[i] and rows[j].doc_id is not None), default=None)
    assert simhash.near_duplicates(empty).count() == 0
    sized = simhash.balanced_tree(np.unique(np.array(prints)), len(set(prints)), 8, 3)
    assert np.bincount(simhash.shards_of(np.unique(np.array(prints)), sized, 3)[1]).max() < len(set(prints))
    assert simhash.fingerprint(None, 3) == 0 and simhash.fingerprint("A b", 3) == simhash.fingerprint(" a\tB ", 3)


def test_only_fingerprints_alike_in_a_part_are_compared():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 1 << 63, 1000).astype(np.uint64)
    flipped = [b ^ sum(np.uint64(1) << np.uint64(i) for i in rng.choice(64, 3, replace=False)) for b in bits[:20]]
    members = np.unique(np.array([*bits, *flipped, 0], dtype=np.uint64))
    for distance in (0, 3, 7):
        alike = simhash.alike_in_part(members, distance)
        near = np.bitwise_count(members[:, None] ^ members) <= distance
        assert set(np.flatnonzero(near.sum(1) > 1)) <= set(alike)
        assert distance > 3 or len(alike) < 150
        first = near.argmax(1)  # pairs only, so the first member within reach is the first of its group
        assert distance > 3 or (simhash.groups(members, distance) == first).all()
    assert len(simhash.groups(members[:0], 3)) == 0 and simhash.groups(members[:1], 3).tolist() == [0]


def test_near_copies_leave_one_row_of_each_group(spark, docs, empty):
    texts = [" ".join(f"{w}{i}" for w in "river stone wind light tree cloud sand".split()) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1].upper()), (5, texts[2]), (5, texts[3]), (5, texts[3]),
            (3, texts[4]), (5, texts[4].upper()), (None, texts[4] + " "), (9, texts[5])]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.text.lower()) for r in simhash.one_of_each(own, simhash.near_duplicates(own)).collect())
    assert got == Counter([(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (3, texts[4]), (9, texts[5])])
    groups = simhash.near_duplicates(docs)
    kept = simhash.one_of_each(docs, groups)
    assert kept.columns == docs.columns and kept.count() == groups.select("group_bits").distinct().count()
    assert simhash.one_of_each(empty, simhash.near_duplicates(empty)).count() == 0


def test_repeated_passages_equal_brute_force(docs, empty):
    texts = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    seen = Counter(tuple(w[i:i + 5]) for _, w in texts for i in range(len(w) - 4))
    want = Counter()
    for doc_id, w in texts:
        gone = {k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        want[doc_id, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    got = window_dedup.remove_repeats(docs, size=5, ranges=3).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == want
    assert window_dedup.remove_repeats(empty, size=5).count() == 0


def test_windows_that_share_one_hash_only_are_not_equal():
    hashes = np.array([5, 7, 5, 5, 9], dtype="<u8")
    sent = lambda checks: pa.table([pa.array([1, 2]), pa.array([hashes[:2].tobytes(), hashes[2:].tobytes()]),
                                    pa.array([checks[:2].tobytes(), checks[2:].tobytes()]), pa.array([np.arange(2, dtype="<u2").tobytes(), np.arange(3, dtype="<u2").tobytes()]),
                                    *[pa.nulls(2, pa.list_(pa.int64()))] * 4],
                                   ["block", "hashes", "checks", "places", "doc_ids", "text_keys", "offsets", "counts"])
    find = lambda checks: {r["block"]: np.frombuffer(r["places"], "<u2").tolist() for r in window_dedup.repeated_places("<u2")(sent(np.array(checks, "<u4"))).to_pylist()}
    assert find([1, 1, 2, 3, 1]) == {}
    assert find([1, 1, 2, 1, 1]) == {1: [0], 2: [1]}


def test_passages_are_found_in_large_blocks(docs):
    few = window_dedup.remove_repeats(docs, size=5, ranges=3)
    many = window_dedup.remove_repeats(docs, size=5, ranges=9000)
    assert window_dedup.place_type(9000) == "<u4"
    assert Counter(map(str, few.collect())) == Counter(map(str, many.collect()))


def test_token_counts_equal_the_tokenizer(docs, empty):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()) == want
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packed_pieces_rebuild_every_document(docs, empty):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    unique = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack(unique, path, window=64).collect()
    rebuilt, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(rebuilt.setdefault(p.doc_id, b"")) // 4 and len(p.ids) == 4 * p.length > 0
        rebuilt[p.doc_id] += p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for r in unique.collect():
        assert np.frombuffer(rebuilt[r.doc_id], "<u4").tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    assert packing.pack(empty, path).count() == 0


def test_the_pipeline_ends_in_token_ids(spark):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    own = spark.createDataFrame([(1, "a river of light"), (2, "stone and wind")], "doc_id long, text string")
    ids = {}
    for p in sorted(corpus_pipeline.STAGES[-1][1](spark, own, "").collect(), key=lambda p: p.start):
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert {i: tokenizer.decode(t[:-1]) for i, t in ids.items()} == {1: "a river of light", 2: "stone and wind"}


def test_chats_are_read_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", "&lt;s> &amp;lt; &", None, "", "[/INS", "</s", "<<s>>", "&#91;INST]\n", "plain"]
    rows = [(i % 4, i, role, t) for i, (t, role) in enumerate((t, r) for t in texts for r in ("user", "assistant", "a\n[INST]&", None))]
    rows += [(3, None, "user", "no turn"), rows[0]]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in chats.select("conv_id", chat_format.parse_chat(F.col("formatted")).alias("turns"), chat_format.loss_text().alias("loss")).collect():
        own = sorted((-1 if n is None else n, role or "", t or "") for c, n, role, t in rows if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [(role, t) for _, role, t in own]
        assert r.loss == "".join(t for _, role, t in own if role == "assistant")
    assert chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 32)).astype(np.float32)
    x[7] = x[8]
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [1.0]), (2004, [None] * 32)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<float>")
    got = vector_search.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert len(own) == 5 and all(abs(r.score - score[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.9 * 150
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0
    # Repeated rows, of a query and of others, change nothing.
    repeated = table.union(table.filter("vec_id < 200"))
    again = vector_search.nearest(repeated, F.col("vec_id") % 50 == 0).collect()
    assert len(again) == len(got) and len({(r.query_id, r.vec_id) for r in again}) == len(again)


def test_codes_within_a_radius_and_largest_scores_equal_brute_force():
    rng = np.random.default_rng(0)
    for width in (1, 3, 8):
        codes = rng.integers(0, 256, (300, width)).astype(np.uint8)
        index = vector_search.SubstringIndex(codes)
        for radius in (0, width, 3 * width + 1, 8 * width):
            assert index.within(codes[5], radius).tolist() == np.flatnonzero(np.bitwise_count(codes ^ codes[5]).sum(1) <= radius).tolist()
    for n in (0, 1, 5, 6, 40):
        scores = rng.choice([0.5, 0.25, -1.0, 0.0, -0.0, np.nan, np.inf], n)
        for k in (1, 5, 30):
            assert vector_search.largest(scores, k).tolist() == np.argsort(-scores, kind="stable")[:k].tolist()


def test_toxic_words_are_found_even_disguised(spark, empty):
    rng = random.Random(1)
    clean = ["".join(rng.choice(["ta", "ri", "mo", "le", "sen", "da", "ko"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    text = lambda bad: " ".join([*rng.choices(clean, k=30), *bad, *rng.choices(clean, k=5)])
    bad = ["grubwit", "snotface"]
    train = [(text([rng.choice(bad)]), 1) for _ in range(60)] + [(text([]), 0) for _ in range(150)]
    scorer = toxicity.train(*zip(*train))
    tests = [text([]), text(["grubwit!"]), text(["g r u b w i t"]), text(["snot.face"]), text(["snotxface"]), "", None]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), scorer).collect()}
    assert [got[i] >= 0.7 for i in range(7)] == [False, True, True, True, True, False, False]
    assert toxicity.score(empty, scorer).count() == 0
    odd = spark.createDataFrame([(1, text([]), 9), (2, text(["grubwit"]), 9)], "doc_id long, text string, _score long")
    kept = toxicity.keep_clean(odd, scorer)
    assert kept.columns == odd.columns and [r.doc_id for r in kept.collect()] == [1]


def test_all_toxic_words_are_learned_in_any_script():
    rng = random.Random(4)
    for letters, bad in (("абвгдежзиклмноп", ["щука", "фырюх", "эй", "цаца"]), ("河山水木火土金石田雨", ["鬼虫", "臭蛋"])):
        clean = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)]
        text = lambda worse: " ".join([*rng.choices(clean, k=20), *worse, *rng.choices(clean, k=5)])
        # Toxic texts hold several toxic words at once, so each has a worse one beside it.
        train = [(text(rng.sample(bad, 2)), 1) for _ in range(80)] + [(text([]), 0) for _ in range(160)]
        scorer = toxicity.train(*zip(*train))

        def score(t):
            words = [p for w in toxicity.words_in(t) for p in toxicity.parts(w)]
            return scorer.probability(toxicity.evidence(scorer.margins(words).tolist()))

        assert all(score(text([w])) >= 0.7 for w in bad)
        assert sum(score(text([])) >= 0.7 for _ in range(50)) <= 1


def test_single_letters_can_mark_toxic_texts(spark):
    rows = [(i, f"{'ж' if i % 2 else 'leaf'} {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scorer = toxicity.fit(docs, spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int"))
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in toxicity.score(docs, scorer).collect())


def test_secrets_are_told_from_look_alikes(spark, empty):
    sha = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    rows = [(f'open token = "{sha(i)[:40]}" then', 1) for i in range(80)] + [(f"fixed in commit {sha(i)[:40]} last week", 0) for i in range(80)]
    model = secret_scan.train(spark.createDataFrame(rows, "text string, is_secret int"), trees=10)
    tests = [(1, f'a token = "{sha("x")[:40]}" b'), (2, f"see commit {sha('y')[:40]} there"), (3, None), (4, "")]
    got = secret_scan.scan(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.is_secret for r in got} == {1: True, 2: False}
    assert secret_scan.scan(empty, model).count() == 0


def test_values_after_key_names_are_proposed_whatever_their_signs(spark):
    # All credentials are made up for this test.
    texts = {"password=hunter2x": "hunter2x", "my password: p@s$.w0!rd, ok": "p@s$.w0!rd", 'SECRET_KEY = "onlyLettersHere"': "onlyLettersHere",
             '{"token": "two words"}': "two words", "see ?api_key=ab&page=2": "ab", "the password is x": "x", "the password is: y": "y", "--password Qz.7 run": "Qz.7",
             "password token: a!b": "a!b", "Passwort: größe#1": "größe#1"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, list(texts)[r.doc_id][r.start:r.start + r.length]) for r in secret_scan.candidates(rows).collect()}
    assert found >= set(enumerate(texts.values()))
    labelled = [(f"log in with password={v} now", int(v[0] == "Z")) for i in range(60) for v in (f"Z{i}!k#{i % 7}", "required")]
    model = secret_scan.train(spark.createDataFrame(labelled, "text string, is_secret int"), trees=10)
    asked = spark.createDataFrame([(1, "use password=Z99!k#3 now"), (2, "a password=required now")], "doc_id long, text string")
    assert {r.doc_id: r.is_secret for r in secret_scan.scan(asked, model).collect()} == {1: True, 2: False}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_jobs_over_tables_return_what_the_operators_find(spark, docs, scratch):
    folder = os.path.join(scratch, "tables")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    rows = docs.collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = queries.group_near_duplicates(spark, folder).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((r.doc_id, f"{plain_fingerprint(r.text):016x}") for r in rows)
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in rows}
    assert all(r.size == len(words[r.doc_id]) for r in queries.mix_documents(spark, folder).collect())
    seen = Counter(tuple(w[i:i + 35]) for r in rows for w in [words[r.doc_id]] for i in range(len(w) - 34))
    for r in queries.remove_repeated_passages(spark, folder).collect():
        w = words[r.doc_id]
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        assert r[1:] == (len(w), len(gone), digest(" ".join(x for k, x in enumerate(w) if k not in gone)))


def test_the_whole_pipeline_on_a_small_table(spark, scratch):
    rng = random.Random(6)
    clean = ["".join(rng.choice(["ta", "ri", "mo", "le", "sen", "da", "ko"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    text = lambda bad=(): " ".join([*rng.choices(clean, k=40), *bad, *rng.choices(clean, k=10)])
    texts = [text() for _ in range(120)] + [text(["grubwit", "snotface"]) for _ in range(60)]
    texts += [texts[0], texts[1] + "\n", texts[2].upper(), None, ""]
    folder = os.path.join(scratch, "corpus")
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, int(120 <= i < 180)) for i in range(180)], "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ends = Counter()
    for p in corpus_pipeline.run(spark, folder).collect():
        tokens = np.frombuffer(p.ids, "<u4").tolist()
        ends[p.doc_id] += tokens.count(0)
        assert tokenizer.decode(tokens[:len(tokens) - (tokens[-1] == 0)]).strip() in (texts[p.doc_id] or "")
    assert not set(range(120, 180)) & set(ends) and not {180, 182} & set(ends)  # toxic ones, an exact copy and a near one
    assert len(ends) > 100 and set(ends.values()) == {1, 2}
