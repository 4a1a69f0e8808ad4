"""Packing: place tokenised documents into as few fixed-length sequences as possible.

Documents are cut only where they are longer than a sequence. How pieces are
packed depends on their lengths alone, and there are at most as many lengths
as a sequence has tokens. So the pieces are counted per length, the counts are
packed, and every piece then looks up its place by its number among the pieces
of its length. A corpus of any size is packed as a whole this way.

The counts are packed by bin completion: take the largest piece left, list
the ways to complete its sequence that no other way dominates, try the fullest
first, and give up a branch as soon as its waste rules out a better packing.
Best-fit decreasing gives the first solution. The search ends when no packing
can be better, or after a fixed amount of work with the best one found.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinesql.functions.shipping import ship_by_value
from cinesql.llm.chunked_bpe import byte_alphabet
from cinesql.llm.tables import read_table, written

CAPACITY = 4096
END_ID = 1
TRIES = 500
WORK = 300_000
KNOWN_WORDS = 1_000_000
VOCABULARY = "word_bpe_49k.json"

Filling = tuple[int, ...]  # the lengths of the pieces of one sequence

# str.split also splits at these separators, which the vocabulary keeps as characters.
_KEPT_SEPARATORS = re.compile("[\x1c-\x1f]")
# Words of these characters change case and compose alike in every library.
_PLAIN = re.compile("[!-~\u00c0-\u017e]+")
# How the vocabulary splits a lower-cased word.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u017e\s]+")


class WordEncoder(dict):
    """Token ids of texts under a vocabulary that never joins words across blanks.

    Maps each word met to its ids (little-endian unsigned 32-bit integers) and
    forgets all of them past KNOWN_WORDS. Plain words go to a faster library,
    to which a zero character stands for the end of a word; any other word,
    and any that may hold a special token, goes to the vocabulary's own.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        alphabet, ranks = byte_alphabet(), {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix("</w>")
            if all(c in alphabet for c in stem):
                data = bytes(alphabet[c] for c in stem) + b"\0" * (stem != token)
                if 0 not in data[:-1] and (data != b"\0" or stem == token):
                    ranks[data] = i
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if _PLAIN.fullmatch(word) and "<|" not in word:
            ids = array("I", self.plain.encode_ordinary("\0".join(_PARTS.findall(word.lower())) + "\0")).tobytes()
        else:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _KEPT_SEPARATORS.search(text):
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.split()))


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Filling, int]]:
    """Best-fit decreasing: each piece, longest first, goes where least room is left over.

    Sequences filled alike are handled together, so the work depends on the
    number of lengths, not of pieces.
    """
    groups: dict[int, list[tuple[Filling, int]]] = {}
    rooms: list[int] = []  # those that groups have, rising

    def add(room: int, filling: Filling, times: int) -> None:
        if times:
            if not groups.get(room):
                insort(rooms, room)
            groups.setdefault(room, []).append((filling, times))

    for n in sorted(counts, reverse=True):
        left = counts[n]
        while left:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                add(capacity, (), -(-left // (capacity // n)))
                continue
            room = rooms[at]
            filling, times = groups[room].pop()
            if not groups[room]:
                del rooms[at]
            most = room // n
            full = min(times, left // most)
            add(room - most * n, filling + (n,) * most, full)
            left, times = left - full * most, times - full
            if times and left < most:
                add(room - left * n, filling + (n,) * left, 1 if left else 0)
                times, left = times - (left > 0), 0
            add(room, filling, times)
    return [group for room in rooms for group in groups[room]]


def completions(counts: dict[int, int], lengths: list[int], room: int, work: list[int], tries: int = TRIES) -> list[Filling]:
    """Undominated ways to fill ``room``, fullest first; all of them, unless that takes more than ``tries`` steps.

    ``counts`` says how often each length is left, ``lengths`` has the lengths
    in rising order, and ``work`` is charged for each step. A filling is
    dominated if another piece still fits, or if a longer piece left out could
    take the place of one of its pieces.
    """
    found: list[tuple[int, Filling]] = []

    def improvable(left: int, chosen: Filling) -> bool:
        for c in {0, *chosen}:
            at = bisect_right(lengths, c)
            while at < len(lengths) and lengths[at] <= c + left:
                if counts[lengths[at]] > chosen.count(lengths[at]):
                    return True
                at += 1
        return False

    stack: list[tuple[int, int, Filling]] = [(len(lengths) - 1, room, ())]
    while stack and tries:
        at, left, chosen = stack.pop()
        at = min(at, bisect_right(lengths, left) - 1)
        while at >= 0 and counts[lengths[at]] <= chosen.count(lengths[at]):
            at -= 1
        tries, work[0] = tries - 1, work[0] - 1
        if at < 0:
            if not improvable(left, chosen):
                found.append((left, chosen))
        else:
            stack.append((at - 1, left, chosen))
            stack.append((at, left - lengths[at], (*chosen, lengths[at])))
    return [chosen for _, chosen in sorted(found)]


def complete_bins(counts: dict[int, int], bins: int, capacity: int, work: list[int]) -> list[tuple[Filling, int]] | None:
    """A packing into ``bins`` sequences, or None if there is none or ``work`` runs out."""
    counts, lengths = dict(counts), sorted(counts)
    allowed = bins * capacity - sum(n * times for n, times in counts.items())
    path: list[tuple[Filling, int]] = []

    def take(filling: Filling, times: int) -> int:
        for n in filling:
            counts[n] -= times
        return times * (capacity - sum(filling))

    def choices(top: int, allowed: int) -> Iterator[tuple[Filling, int]]:
        counts[top] -= 1
        ways = completions(counts, lengths, capacity - top, work)
        counts[top] += 1
        for way in ways:
            filling = (top, *way)
            waste = capacity - sum(filling)
            most = min(counts[n] // times for n, times in Counter(filling).items())
            most = min(most, allowed // waste) if waste else most
            yield from ((filling, times) for times in sorted({most, min(most, 1)} - {0}, reverse=True))

    levels: list[Iterator[tuple[Filling, int]]] = []
    while work[0] > 0:
        if len(levels) == len(path):
            top = next((n for n in reversed(lengths) if counts[n]), None)
            if top is None:
                return path
            levels.append(choices(top, allowed))
        chosen = next(levels[-1], None)
        work[0] -= 1
        if chosen:
            allowed -= take(*chosen)
            path.append(chosen)
        else:
            levels.pop()
            if not path:
                return None
            filling, times = path.pop()
            allowed -= take(filling, -times)
    return None


def pack(counts: dict[int, int], capacity: int = CAPACITY, work: int = WORK) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences get each, as few in all as found.

    ``counts`` has the number of pieces of each length. ``work`` bounds the
    steps of the search beyond best fit; the result is whole in any case.
    """
    best, left = best_fit(counts, capacity), [work]
    least = -(-sum(n * times for n, times in counts.items()) // capacity)
    while (bins := sum(times for _, times in best)) > least:
        better = complete_bins(counts, bins - 1, capacity, left)
        if better is None:
            break
        best = better
    return best


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every row of ``docs(doc_id, text)``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    A document's ids end with END_ID, so an empty or null text has one.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(vocabulary), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    schema = docs.select("doc_id").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``part`` and ``nth``, a number among the pieces of the same length in that part."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, met = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            nth = batch.groupby("length").cumcount() + batch["length"].map(met).fillna(0).astype(np.int64)
            met.update(batch["length"].tolist())
            yield batch.assign(part=part, nth=nth)

    return pieces.mapInPandas(run, pieces.select("*").schema.add("part", "long").add("nth", "long"))


def places(packing: list[tuple[Filling, int]]) -> dict[str, np.ndarray]:
    """Runs of pieces of one length that lie at the same offset of consecutive sequences, sorted.

    ``length`` and ``first``, the number of the run's first piece among those
    of its length, lead to ``sequence``, where that piece lies, and ``offset``.
    """
    met, sequence, runs = Counter(), 0, []
    for filling, times in packing:
        offset = 0
        for n in filling:
            runs.append((n, met[n], sequence, offset))
            met[n] += times
            offset += n
        sequence += times
    return dict(zip(("length", "first", "sequence", "offset"), np.array(sorted(runs), np.int64).reshape(-1, 4).T))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces(doc_id, piece, length, ...)`` with ``sequence_id`` and ``offset``.

    The driver sees one number per length, and tasks get a table whose size
    depends on ``capacity`` alone.
    """
    table = written(numbered(pieces), "pieces")
    counts = table.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["length"]: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = table.sparkSession.sparkContext.broadcast(places(pack(totals, capacity)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first, sequence, offset = (runs.value[c] for c in ("length", "first", "sequence", "offset"))
        keys = (length << 48) + first  # fewer than 2**48 pieces have the same length
        for batch in batches:
            number = (batch["nth"] + batch["before"]).to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + number, side="right") - 1
            yield batch.drop(columns=["part", "nth", "before"]).assign(
                sequence_id=sequence[at] + number - first[at], offset=offset[at])

    rows = table.join(starts, ["part", "length"]).select(*table.columns, "before")
    return rows.mapInPandas(run, pieces.select("*").schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack every row of ``docs(doc_id, text)``; one row per piece.

    ``vocabulary`` is the path of a tokenizers file that every executor can
    read. Other columns are ignored.
    """
    return pack_pieces(cut_pieces(docs, vocabulary, capacity), capacity)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of CAPACITY tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, root, "documents"), os.path.join(folder, VOCABULARY))


ship_by_value(__name__)
