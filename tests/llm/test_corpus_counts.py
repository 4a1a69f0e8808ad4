"""Repeated passages, phrases and conversation tries against brute force on made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinesql.llm.conversation_trie import SpillingQueue, ordered_turns, prefix_trie, with_shared_openings
from cinesql.llm import phrases
from cinesql.llm.phrases import best_phrases, open_phrases, phrase_counts, phrase_keys
from cinesql.llm.repeated_passages import remove_repeated_passages
from cinesql.llm.sparse_counters import BITMAP_BITS, COUNTERS, packed_counters, shared, without_marked

DOCS = "doc_id bigint, text string, lang string, firsts string, a int, shard int"


def made_up_docs() -> list[tuple]:
    """Random texts with shared passages, copies, odd blanks and characters, and missing values."""
    rng = random.Random(5)
    words = ["ab", "b", "c'd", "É", "x y", "z", "日本", "Q", "q"]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \t\n", "a " * 90, "one", passage, passage, f"{passage} end.", f"start, {passage}\x0b{passage}"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(60))) + rng.choice([". ", "\n", ""]) + passage[:99] for _ in range(40)]
    texts.append(" ".join(rng.choices(words, k=30_000)))
    langs = ["en", "fr", None, ""]
    return [(i * 7 % 101, text, langs[i % 4], "clash", 1, 2) for i, text in enumerate(texts)]


def words_left(rows: list[tuple], size: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted((r[0], r[1] or "") for r in rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        removed = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                removed.update(range(i, i + size))
            seen.add(window)
        out[doc_id] = len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed)
    return out


@pytest.mark.parametrize("size", [8, 11, 20])
def test_repeated_passages_equal_brute_force(spark, size):
    rows = made_up_docs()
    got = remove_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5), size).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == words_left(rows, size)


def test_passages_of_rows_without_or_with_equal_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text), (None, text), (3, text), (3, text), (4, text)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.n_removed) for r in got) == {(None, 0): 2, (3, 0): 2, (4, 30): 1}


def phrases_by_hand(rows: list[tuple], top: int, least: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        found = []
        for phrase, a in n.items():
            longer = [b for other, b in n.items() if b >= least and len(other) > len(phrase) and any(
                other[i:i + len(phrase)] == phrase for i in range(len(other)))] if a >= least else []
            if len(phrase) > 1 and a >= least and not any(100 * b >= 80 * a for b in longer):
                cuts = [(2_000_000 * a // (n[phrase[:k]] + n[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        out += [(lang, rank, text.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_equal_brute_force(spark, shards):
    rows = made_up_docs()[:-1]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    got = sorted(map(tuple, best_phrases(docs, top=25, min_count=6, shards=shards).collect()))
    assert got == phrases_by_hand(rows, 25, 6)
    assert len(got) > 50


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert remove_repeated_passages(docs).isEmpty()
    assert best_phrases(docs).isEmpty()


def bitmap_of(keys: np.ndarray) -> np.ndarray:
    """A bitmap that marks the given hashes."""
    bits = np.zeros(1 << BITMAP_BITS, np.uint8)
    bits[keys >> np.uint64(64 - BITMAP_BITS)] = 1
    return np.packbits(bits)


def test_frequent_phrases_are_not_counted_again():
    codes = np.array([5, 6, 7, 0, 5, 6], np.uint32)
    (words, _), (pairs, _) = phrase_keys(codes, 2)
    none = bitmap_of(words[:0])
    assert [len(k) for k in open_phrases(codes, 2, none, none, True)] == [5, 0]
    known = bitmap_of(np.array([words[0], words[1], pairs[0]]))  # the words 5 and 6 and the phrase "5 6"
    assert [k.tolist() for k in open_phrases(codes, 2, known, none, True)] == [[words[2]], []]


def test_counters_of_frequent_phrases_are_not_moved_again(spark):
    keys = np.array([1 << 60, 1 << 61, (1 << 61) + (1 << 50), 1 << 63], np.uint64)
    counters = spark.createDataFrame(packed_counters([keys]), COUNTERS)
    left = without_marked(counters, shared(spark, bitmap_of(keys[1::2]))).toPandas()
    assert left.sort_values("block").values.tolist() == packed_counters([keys[::2]]).values.tolist()


def test_common_phrases_stay_in_their_task(spark, monkeypatch):
    """Words met throughout are sent on once by a task, however often rare ones fill its memory."""
    monkeypatch.setattr(phrases, "HELD_PHRASES", 5)
    monkeypatch.setattr("cinesql.llm.flat_words.CHUNK_BYTES", 1)
    rows = [("en", " ".join(["a b"] * 9 + [f"r{i}. r{i}. s{i}. s{i}. t{i}. t{i}"])) for i in range(40)]
    everything = np.full(1 << (BITMAP_BITS - 3), 255, np.uint8)
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    sent = docs.mapInPandas(phrases._count(1, shared(spark, everything)), "lang string, words int, phrase string, n bigint").collect()
    assert [r.n for r in sent if r.phrase == "a"] == [360]
    assert {r.phrase: r.n for r in phrase_counts(docs, 2, 1).collect()}["r7"] == 2
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie(with_shared_openings(ordered_turns(turns))).isEmpty()


def test_words_with_the_same_number_are_counted_apart(spark):
    """Among many words two share their 32-bit number; each still has its own count."""
    words = [f"w{i}" for i in range(300_000)]
    codes = phrases.CodedWords([" ".join(words).encode()], ["en"]).codes
    order = np.argsort(codes, kind="stable")
    at = int(np.flatnonzero(np.diff(codes[order]) == 0)[0])
    one, other = words[order[at]], words[order[at + 1]]
    docs = spark.createDataFrame([("en", f"{one} x. " * 4 + f"{other} x. " * 3)], "lang string, text string")
    got = {r.phrase: r.n for r in phrase_counts(docs, 2, 2).collect() if r.words}
    assert got == {one: 4, other: 3, "x": 7, f"{one} x": 4, f"{other} x": 3}


def test_counts_leave_a_task_in_few_rows(spark):
    """However many phrases a task has counted, it sends a bounded number of rows, with nothing left out."""
    everything = shared(spark, np.full(1 << (BITMAP_BITS - 3), 255, np.uint8))
    docs = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(5_000)))], "lang string, text string").coalesce(1)
    sent = docs.mapInPandas(phrases._packed(phrases._count(1, everything)), phrases.PACKED).collect()
    assert len(sent) <= phrases.PACKS + 1
    assert sorted(p for r in sent if r.words for p in r.phrases.split("\n")) == sorted(f"w{i}" for i in range(5_000))
    assert [r.counts for r in sent if not r.words] == [[5_000]]


def test_trie_equals_brute_force(spark):
    # Made-up chat turns; few different ones, so that many conversations begin alike.
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "", None, "日本 ok"]), 0)
            for c in range(300) for t in range(rng.randrange(1, 9))]
    rows += [(7, None, "user", "before all", 0), (None, 1, "user", "nobody's", 0)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth int")
    placed = ordered_turns(turns)
    got = Counter(map(tuple, prefix_trie(with_shared_openings(placed)).collect()))

    talks = defaultdict(list)
    for c, t, role, text, _ in rows:
        if c is not None:
            talks[c].append((t is not None, t or 0, role or "", text or ""))
    talks = {c: [turn[2:] for turn in sorted(turns)] for c, turns in talks.items()}
    whole = {}
    for c, own in talks.items():
        h = zlib.crc32(str(c).encode()) % 6
        whole[c] = tuple(talks.get(c - c % 100, [])[:h] + own[h:])
    members, children = defaultdict(list), Counter()
    for c in sorted(whole):
        for d in range(len(whole[c]) + 1):
            members[whole[c][:d]].append(c)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    want = Counter()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if whole[c] == node)
        parent = members[node[:-1]][0] if node else None
        want[(ids[0], len(node), parent, len(ids), children[node], leaves[node], saved[node],
              hashlib.sha256(ends.encode()).hexdigest())] += 1
    assert got == want


def test_queue_spills_and_keeps_order():
    queue = SpillingQueue(limit=10)
    messages = [(int(a), i) for i, a in enumerate(np.random.default_rng(1).integers(0, 20, 200))]
    for message in messages:
        queue.push(message)
    got = [m for address in range(20) for m in queue.pop_for((address,))]
    assert [a for a, _ in got] == sorted(a for a, _ in messages)
    assert sorted(got) == sorted(messages)
