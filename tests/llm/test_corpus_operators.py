"""The corpus operators against direct computations on small, made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from strata.llm import (decontamination, divergence, grammar, line_duplicates, near_duplicates, packing,
                        recompression, sharding, snapshots, weak_labels)
from strata.llm.phrase_index import suffix_order

SCHEMA = "doc_id long, text string, lang string, n_words string"
SPACE = r"[^\x20\x09-\x0D]+"


def made_up_texts() -> list[tuple]:
    """Invented text: copies, near copies, shared passages, repeats, nulls and blanks."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "É", "Straße"]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage = make(200), make(40)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:90], "changed", *base[91:]]), None, "", " \n\t ", "one",
             "Two words", " ".join(make(60) + passage + make(30)), " ".join(passage + make(70)),
             "same " * 50, "x" * 5000, "a line of some words\nanother one here\na line of some words",
             " ".join(make(25)) + "\n" + " ".join(make(3000)), "THE Same text here now", "the same text here now"]
    rows = [(i, t, rng.choice(["en", "de", None, "xx"]), "own") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[6]]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def distinct(rows):
    return dict(sorted({r[0]: r[1] for r in rows}.items()))


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in divergence.judge_quality(docs).collect()}
    for i, text in distinct(rows).items():
        words = re.findall(SPACE, text or "")
        windows = list(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} \
            if len(words) < 500 else None
        assert got[i].n_words == len(words) and got[i].word_chars == sum(map(len, words))
        if again is not None:
            assert got[i].n_repeat_words == len(again)
            assert got[i].base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (got[i].base_failed and got[i].kept)


def test_benchmark_passages_are_found_and_cut(spark, docs, rows):
    passage = rows[9][1].split()[:15]
    items = [(1, " ".join(passage)), (2, "two WORDS!"), (3, None), (4, "absent " * 12), (1, " ".join(passage))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one = {r.doc_id: r for r in decontamination.remove_passages(docs, benchmark).collect()}
    many = {r.doc_id: r for r in decontamination.remove_passages(docs, benchmark, block_bytes=60).collect()}
    assert one == many
    assert {i: (r.n_hit, r.item_ids) for i, r in one.items() if r.n_hit} == {
        7: (2, [2]), 8: (15, [1]), 9: (15, [1])}
    assert " ".join(passage) not in one[8].text and one[0].text == rows[0][1] and one[3].text is None


@pytest.mark.parametrize("largest", [5, 2**21 - 1, 2**21, 2**31 - 1])
def test_suffixes_are_sorted_whatever_the_size_of_the_vocabulary(largest):
    rng = random.Random(3)
    symbols = [rng.choice([2, 3, largest // 2, largest - 1, largest]) for _ in range(500)] + [1]
    assert suffix_order(np.array(symbols)).tolist() == sorted(range(501), key=lambda i: symbols[i:])


def test_near_duplicates_equal_brute_force(docs, rows):
    sets, group = {}, {}
    for i, text in distinct(rows).items():
        w = re.findall(SPACE.encode(), (text or "").encode().lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        group[i] = min([group[j] for j in group if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
                        and sets[i]] or [i])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_the_pipeline_drops_copies_that_are_80_percent_alike(spark):
    words = [f"w{i}" for i in range(200)]
    ending = lambda n: " ".join(words[:-n] + [f"new{n}x{i}" for i in range(n)])
    # Of 196 shingles each, 177 are shared (82 %) and 172 (78 %).
    docs = spark.createDataFrame([(1, " ".join(words)), (2, ending(19)), (3, ending(24))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()) == [1, 3]


def test_repeated_passages_equal_brute_force(docs, rows):
    seen, expected = set(), {}
    for i, text in distinct(rows).items():
        words, hit = re.findall(SPACE, text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                hit.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(hit), " ".join(w for k, w in enumerate(words) if k not in hit))
    got = recompression.remove_repeats(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_similar_lines_equal_brute_force(docs, rows):
    earlier, expected = [], {}
    for i, text in distinct(rows).items():
        kept = []
        for line in (text or "").split("\n"):
            words = {w for w in line.split(" ") if w}
            if not any(10 * len(words & e) >= 9 * len(words | e) for e in earlier if words):
                kept.append(line)
            earlier.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    got = line_duplicates.remove_similar_lines(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: r.text for r in got} == expected


def test_shards_are_gapless_and_grow_into_the_new_one_only(docs, rows):
    got = sharding.assign_shards(docs, 5).collect()
    assert all(r.grown_shard in (r.shard, 5) for r in got)
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {(r.doc_id, r["size"], r.text_crc32) for r in got} == {
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in distinct(rows).items()}


def ids_of(path, text, end):
    t = tokenizers.Tokenizer.from_file(path)
    return [*t.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_token_files_round_trip(spark, docs, rows, tokenizer_path):
    path = grammar.token_file_folder(spark)
    grammar.write_token_files(docs, tokenizer_path, path, block_bytes=3000)
    got = sorted(grammar.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    start = 0
    for r in got:
        ids = ids_of(tokenizer_path, rows[r.doc_id][1], 2)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    ids = b"".join(r.ids for r in got)
    for begin, end in ((0, start), (150, 151), (333, start - 1000), (start, start + 5)):
        some = sorted(grammar.read_token_range(spark, path, begin, end).collect(), key=lambda r: r.start)
        assert b"".join(r.ids for r in some) == ids[4 * begin:4 * end]
    some = grammar.read_token_range(spark, path, doc_ids=[2, 13]).collect()
    assert {(r.doc_id, r.start, r.ids) for r in some} == {(r.doc_id, r.start, r.ids) for r in got if r.doc_id in (2, 13)}


def test_pairs_are_replaced_until_no_rule_pays():
    rng = np.random.default_rng(4)
    copied = rng.integers(0, 9000, 3000)
    docs = [np.concatenate([copied, rng.integers(0, 9000, 50)]) for _ in range(6)] + [np.full(999, 7), copied[:1]]
    ids, ends = np.concatenate(docs).astype(np.uint32), np.cumsum([len(d) for d in docs])
    symbols, symbol_ends, rules, first = grammar.compress(ids, ends)
    assert (grammar.expand(symbols, rules, first) == ids).all()
    left = Counter()
    for doc in np.split(symbols.tolist(), symbol_ends[:-1]):
        left.update(set(zip(doc[:-1].tolist(), doc[1:].tolist())))
    assert max(left.values()) < 4 and len(symbols) + 3 * len(rules) < len(ids) * 0.6


def test_packing_fills_sequences_without_gaps(docs, rows, tokenizer_path):
    got = packing.pack_documents(docs, tokenizer_path, sequence_length=128).collect()
    places, tokens = {}, 0
    for r in got:
        ids = ids_of(tokenizer_path, rows[r.doc_id][1], 0)
        assert r.ids_crc32 == crc(ids[r.start:r.start + r.length])
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        tokens += r.length
    assert tokens == sum(len(ids_of(tokenizer_path, r[1], 0)) for r in rows)
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 128
    assert len(places) <= -(-tokens // 128) + 2


def test_only_the_longest_conversations_stay(spark):
    # Made-up chat turns.
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    logged = {1: chat[:2], 2: chat, 3: chat[:1], 4: chat, 5: [("user", "other")]}
    turns = [(c, n + c, role, text) for c, said in logged.items() for n, (role, text) in enumerate(said)]
    df = spark.createDataFrame([*turns, turns[0], (None, 1, "user", "lost"), (5, None, "user", "last")],
                               "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.text for r in snapshots.longest_conversations(df).collect()}
    assert got == {2: "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n<|unknown|>\nbye",
                   5: "<|user|>\nother\n<|user|>\nlast"}


def test_quality_scores_agree_with_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = weak_labels.score_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    both = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good = [r.kept for r in both if r.quality == 1]
    bad = [r.kept for r in both if r.quality == 0]
    assert sum(good) / len(good) > 0.95 and sum(bad) / len(bad) < 0.4


def test_empty_tables(spark, docs, tokenizer_path):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (divergence.judge_quality(none), decontamination.remove_passages(none, benchmark),
                   near_duplicates.near_duplicates(none), line_duplicates.remove_similar_lines(none),
                   recompression.remove_repeats(none), sharding.assign_shards(none),
                   packing.pack_documents(none, tokenizer_path), weak_labels.score_quality(none)):
        assert result.count() == 0
