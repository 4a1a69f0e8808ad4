"""Phrases whose words stand together far more often than apart, per language.

Frequent phrases are found by dynamic itemset counting. The corpus is dealt
into shards that are scanned in turn, over and over. Single words are counted
from the start; a longer phrase joins the scans as soon as both phrases that
are one word shorter have reached the threshold, wherever the scan stands, and
leaves after one full cycle, when every shard has been counted for it. So
phrases of all lengths are counted side by side. The scans count in hashed
counters (see ``sparse_counters``), which may let a rare phrase pass but never
stop a frequent one; a last pass over the texts counts what passed exactly.

The scans read a copy of the corpus in which words are numbers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesql.functions.shipping import ship_by_value
from cinesql.llm.flat_words import ODD, FlatWords, chunks
from cinesql.llm.sparse_counters import BITMAP_BITS, COUNTERS, counters_of, is_marked, mix, opened, reached, shared, without_marked
from cinesql.llm.tables import read_table, written

MIN_COUNT = 30
LONGEST = 4
SHARDS = 3
TOP = 2000
HELD_PHRASES = 100_000
PACKS = 64

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b"\t "


class CodedWords:
    """The words of several texts as 32-bit numbers that differ between languages.

    ``hashes`` has 64 bits per word, enough to tell all words apart; ``codes``
    are their upper halves, which a few words share.
    """

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.flat = flat = FlatWords([text.lower() for text in texts], PIECE_ENDS + BLANKS)
        names = sorted(set(langs))
        own = FlatWords([name.encode("utf-8", "replace") for name in names], b"\x00", b"\x00")
        salts = np.zeros(len(names), np.uint64)
        salts[np.diff(own.bounds) > 0] = own.hashes()[own.bounds[:-1][np.diff(own.bounds) > 0]]
        self.text = np.repeat(np.arange(len(texts)), np.diff(flat.bounds))
        salt = salts[np.searchsorted(names, langs)] if names else salts
        self.hashes = mix(flat.hashes() + salt[self.text] * ODD)
        self.codes = np.maximum(self.hashes >> np.uint64(32), np.uint64(1))
        ends = np.zeros(256, np.uint8)
        ends[list(PIECE_ENDS)] = 1
        self.piece = np.cumsum(ends[flat.data], dtype=np.int64)[flat.starts]

    def with_gaps(self) -> np.ndarray:
        """The numbers in order, with a zero between pieces."""
        gaps = np.cumsum(np.diff(self.piece, prepend=-1) != 0)
        out = np.zeros(len(gaps) + (int(gaps[-1]) if len(gaps) else 0), np.uint32)
        out[np.arange(len(gaps)) + gaps] = self.codes
        return out


def _chunks_with_langs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], list[str]]]:
    for batch in batches:
        langs = batch["lang"].tolist()
        at = 0
        for texts in chunks(batch["text"]):
            yield texts, langs[at: at + len(texts)]
            at += len(texts)


def _encode(shards: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = TaskContext.get().partitionId()
        for texts, langs in _chunks_with_langs(batches):
            yield pd.DataFrame({"shard": [turn % shards], "codes": [CodedWords(texts, langs).with_gaps().tobytes()]})
            turn += 1

    return run


def phrase_keys(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, a hash per start and whether the phrase stays within a piece."""
    word, there = mix(codes.astype(np.uint64) * ODD), codes != 0
    key, whole = word, there
    for length in range(1, longest + 1):
        if length > 1:
            key = mix(key[:-1] * ODD + word[length - 1:])
            whole = whole[:-1] & there[length - 1:]
        yield key, whole


def _marked_at(bitmap: np.ndarray, key: np.ndarray, among: np.ndarray) -> np.ndarray:
    out, at = np.zeros(len(key), bool), np.flatnonzero(among)
    out[at] = is_marked(bitmap, key[at])
    return out


def open_phrases(codes: np.ndarray, longest: int, frequent: np.ndarray, before: np.ndarray, words: bool) -> Iterator[np.ndarray]:
    """Hashes of the phrases to count in this scan.

    These are the phrases whose parts are ``frequent`` now, but weren't one
    full cycle ``before``, and all words if ``words`` holds. What is frequent
    itself by now needs no more counting.
    """
    now = old = None
    for key, whole in phrase_keys(codes, longest):
        now = whole if now is None else whole & now[:-1] & now[1:]
        known = _marked_at(frequent, key, now)
        if old is None:
            old = whole
            if words:
                yield key[whole & ~known]
        else:
            old = now & old[:-1] & old[1:]
            yield key[now & ~old & ~known]
        now, old = known, _marked_at(before, key, old)


def _scan(longest: int, frequent, before, words: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, old = opened(frequent), opened(before)
        yield from counters_of(
            keys for batch in batches for codes in batch["codes"]
            for keys in open_phrases(np.frombuffer(codes, np.uint32), longest, now, old, words))

    return run


def frequent_phrase_bitmap(coded: DataFrame, min_count: int, longest: int, shards: int) -> np.ndarray:
    """A bitmap that marks every phrase of up to ``longest`` words that occurs ``min_count`` times.

    ``coded(shard, codes)`` is a written table, partitioned by shard.
    """
    spark = coded.sparkSession
    frequent = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    quiet, sent, scans = 0, [shared(spark, frequent)], []  # what was frequent before each scan
    while True:
        turn = len(scans)
        before = max(turn - shards, 0)
        scan = coded.where(F.col("shard") == turn % shards).select("codes").mapInPandas(
            _scan(longest, sent[turn], sent[before], turn < shards), COUNTERS)
        scans.append(written(scan, "phrase-counters"))
        known = int(np.bitwise_count(frequent).sum())
        cycle = reduce(DataFrame.unionByName, scans[-shards:])
        frequent |= reached(without_marked(cycle, sent[turn]) if turn else cycle, min_count)
        quiet = quiet + 1 if int(np.bitwise_count(frequent).sum()) == known else 0
        if quiet >= shards:  # nothing has become frequent for a full cycle, so no phrase is open
            return frequent
        sent.append(shared(spark, frequent))
        if before:
            sent[before - 1].destroy()


def _phrases_at(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each phrase of ``length`` words that starts at the words ``first``."""
    key = hashes[first]
    for i in range(1, length):
        key = mix(key * ODD + hashes[first + i])
    return key


def _count(longest: int, frequent):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = opened(frequent)
        names: dict[int, tuple[str, int, str]] = {}
        keys, counts, totals = [], [], {}

        def counted(held: int) -> pd.DataFrame:
            """The counts so far of all but the ``held`` commonest phrases, which stay here: they will come again."""
            key, at = np.unique(np.concatenate(keys), return_inverse=True)
            sums = np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)
            order = np.argsort(-sums, kind="stable")
            keys[:], counts[:] = [key[order[:held]]], [sums[order[:held]]]
            out = pd.DataFrame([names.pop(k) for k in key[order[held:]].tolist()], columns=["lang", "words", "phrase"])
            return out.assign(n=sums[order[held:]])

        for texts, langs in _chunks_with_langs(batches):
            coded = CodedWords(texts, langs)
            flat, data = coded.flat, coded.flat.data.tobytes()
            for lang, n in zip(langs, np.diff(flat.bounds).tolist()):
                totals[lang] = totals.get(lang, 0) + n
            codes = coded.with_gaps()
            word = np.cumsum(codes != 0) - 1  # which word stands at each place
            marked = None
            for length, (key, whole) in enumerate(phrase_keys(codes, longest), 1):
                among = whole if marked is None else whole & marked[:-1] & marked[1:]
                marked = _marked_at(marks, key, among)
                starts = word[np.flatnonzero(marked)]
                found, first, n = np.unique(
                    _phrases_at(coded.hashes, starts, length), return_index=True, return_counts=True)
                keys.append(found)
                counts.append(n)
                for k, i in zip(found.tolist(), starts[first].tolist()):
                    if k not in names:
                        part = data[flat.starts[i]: flat.ends[i + length - 1]]
                        names[k] = langs[coded.text[i]], length, b" ".join(part.split()).decode("utf-8")
            if len(names) >= 2 * HELD_PHRASES:
                yield counted(HELD_PHRASES)
        if keys:
            yield counted(0)
        yield pd.DataFrame([(lang, 0, "", n) for lang, n in totals.items()], columns=["lang", "words", "phrase", "n"])

    return run


PACKED = "lang string, words int, pack int, phrases string, counts array<bigint>"


def _packed(count):
    """The counts of a task in few rows, each with many phrases; a phrase is in the same pack in all tasks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in count(batches):
            packs: dict[tuple[str, int, int], tuple[list[str], list[int]]] = {}
            for lang, words, phrase, n in zip(found["lang"], found["words"], found["phrase"], found["n"]):
                phrases, counts = packs.setdefault((lang, words, zlib.crc32(phrase.encode()) % PACKS), ([], []))
                phrases.append(phrase)
                counts.append(n)
            yield pd.DataFrame(
                [(*pack, "\n".join(phrases), counts) for pack, (phrases, counts) in packs.items()],
                columns=["lang", "words", "pack", "phrases", "counts"])

    return run


def _added(min_count: int):
    """Add up sorted packs and keep the phrases that occur ``min_count`` times."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (lang, words, _), parts in groupby(rows, key=lambda row: (row.lang, row.words, row.pack)):
            sums: dict[str, int] = {}
            for part in parts:
                for phrase, n in zip(part.phrases.split("\n"), part.counts.tolist()):
                    sums[phrase] = sums.get(phrase, 0) + n
            kept = [(lang, words, phrase, n) for phrase, n in sums.items() if n >= min_count or words == 0]
            yield pd.DataFrame(kept, columns=["lang", "words", "phrase", "n"])

    return run


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of all phrases that occur at least ``min_count`` times.

    ``docs`` has ``lang`` and ``text``. One more row per language, with 0
    ``words`` and an empty phrase, counts all its words. ``min_count`` is at
    most 255.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    coded = written(rows.mapInPandas(_encode(shards), "shard int, codes binary"), "coded-texts", "shard")
    frequent = shared(docs.sparkSession, frequent_phrase_bitmap(coded, min_count, longest, shards))
    packs = rows.mapInPandas(_packed(_count(longest, frequent)), PACKED).repartition("lang", "words", "pack")
    return packs.sortWithinPartitions("lang", "words", "pack").mapInPandas(
        _added(min_count), "lang string, words int, phrase string, n bigint")


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def best_phrases(
    docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, longest: int = LONGEST, shards: int = SHARDS
) -> DataFrame:
    """The ``top`` phrases of each language, best first: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times is cut in two, where its parts occur
    ``l`` and ``r`` times; its score is 2,000,000 * a / (l + r) at the worst
    cut, rounded down. Phrases that mostly stand inside a longer one (in at
    least 80 of 100 cases) are left out. ``n`` counts the language's words.

    ASCII capitals are lowered. Null texts are empty, and rows without a
    language form the language ``und``. No words give an empty table.
    """
    counts = written(phrase_counts(docs, min_count, longest, shards), "phrase-counts")
    number = {name: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(f"{name}_n")) for name in ("left", "right")}
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = found.select("lang", "phrase", "words", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = (
        cuts.withColumn("left", _part(F.col("w"), F.lit(1), F.col("k")))
        .withColumn("right", _part(F.col("w"), F.col("k") + 1, F.col("words") - F.col("k")))
        .join(number["left"], ["lang", "left"]).join(number["right"], ["lang", "right"])
    )
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (cast(left_n as decimal(20, 0)) + right_n)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", F.col("left_n").alias("l"), F.col("right_n").alias("r"))).alias("cut"))

    inner = [
        F.when((F.col("words") > size) & (F.col("words") >= start + size - 1), _part(F.col("w"), F.lit(start), F.lit(size)))
        for size in range(2, longest) for start in range(1, longest - size + 2)
    ]
    around = (
        found.where("words > 2").select("lang", "a", F.explode(F.array_compact(F.array(*inner))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")) if inner else None
    )
    if around is not None:
        scored = scored.join(around, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (F.col("longer") * F.lit(100).cast("decimal(3,0)") < F.col("a") * F.lit(80).cast("decimal(2,0)")))
    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each language is ranked in parts first, so the last ranking sees a bounded number of rows.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(32))).orderBy(*best)
    leaders = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language of the corpus."""
    return best_phrases(read_table(spark, root, "documents"))


ship_by_value(__name__)
