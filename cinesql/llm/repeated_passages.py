"""Removing passages that stand earlier in the corpus already.

A passage is a window of consecutive words. Most windows occur once, so a
count-min sketch comes first: each task counts the windows of its documents
in hashed counters, the counters of all tasks are merged, and windows whose
counters stay at one are settled. To keep the sketch small, a window is
counted through its anchor, the run of ANCHOR_WORDS words with the smallest
hash among those inside it. Equal windows have equal anchors, and neighbouring
windows mostly share one, so an anchor is counted about once in seven words
and its count is never below that of its windows.

A second pass groups the remaining windows exactly and finds the first
document of each. A third removes, in every document, the words covered by
windows that another document or an earlier place has first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesql.functions.shipping import ship_by_value
from cinesql.llm.flat_words import ODD, FlatWords, chunks
from cinesql.llm.sparse_counters import COUNTERS, counters_of, is_marked, mix, opened, reached, shared
from cinesql.llm.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
HELD_WINDOWS = 1 << 20
BLANKS = b"\t\n\x0b\x0c\r "


def runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash for every run of ``words`` consecutive words, by its first word."""
    out, width, parts = hashes, 1, []
    while True:
        if words & width:
            parts.append((out, width))
        if 2 * width > words:
            break
        out = mix(out[:-width] * ODD + out[width:]) if len(out) > width else out[:0]
        width *= 2
    total, at = None, 0
    for part, width in reversed(parts):
        total = part if total is None else mix(total[: max(len(part) - at, 0)] * ODD + part[at: at + len(total)])
        at += width
    return total[: max(len(hashes) - words + 1, 0)]


def anchors(hashes: np.ndarray, words: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The runs' hashes and, for each window, the place of its anchor among them.

    Of equal runs the first in the window counts.
    """
    grams = runs(hashes, ANCHOR_WORDS)
    span = words - ANCHOR_WORDS + 1
    n = max(len(grams) - span + 1, 0)
    # The leading bits order the runs, the trailing ones say where they are.
    place = np.uint64((1 << 32) - 1)
    best, width = (grams & ~place) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= span and n:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    lowest = np.minimum(best[:n], best[span - width: span - width + n])
    return grams, (lowest & place).astype(np.int64)


class Windows:
    """All windows of several texts, with their anchors."""

    def __init__(self, texts: list[bytes], words: int):
        self.flat = FlatWords(texts, BLANKS)
        self.hashes, self.words = self.flat.hashes(), words
        self.grams, self.anchor = anchors(self.hashes, words)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.flat.bounds))  # of each word
        n = len(self.anchor)
        self.starts = np.flatnonzero(self.text[:n] == self.text[words - 1: words - 1 + n])

    def anchor_hashes(self) -> np.ndarray:
        """The hash of each anchor, once for each place where it stands."""
        at = self.anchor[self.starts]
        return self.grams[at[np.flatnonzero(np.diff(at, prepend=-1))]]

    def doubtful(self, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that the sketch can't settle."""
        starts = self.starts[is_marked(bitmap, self.grams[self.anchor[self.starts]])]
        return starts, runs(self.hashes, self.words)[starts]

    def second_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the same windows that are independent of the first ones."""
        return runs(mix(self.hashes + ODD), self.words)[starts]


def _sketch(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from counters_of(
            Windows(texts, words).anchor_hashes() for batch in batches for texts in chunks(batch["text"]))

    return run


def _combined(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """Each window once, with its smallest id."""
    out = pd.concat(parts)
    out = out.iloc[np.lexsort((out["doc_id"], out["b"], out["a"]))]
    a, b = out["a"].to_numpy(), out["b"].to_numpy()
    return out[np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])]


def _windows(bitmap, words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks, held, size = opened(bitmap), [], 0
        for batch in batches:
            at = 0
            for texts in chunks(batch["text"]):
                ids = batch["doc_id"].to_numpy()[at: at + len(texts)]
                at += len(texts)
                windows = Windows(texts, words)
                starts, a = windows.doubtful(marks)
                b = windows.second_hashes(starts)
                held.append(pd.DataFrame({
                    "a": a.astype(np.int64), "b": b.astype(np.int64), "doc_id": ids[windows.text[starts]]}))
                size += len(starts)
                if size >= HELD_WINDOWS:
                    yield _combined(held)
                    held, size = [], 0
        if size:
            yield _combined(held)

    return run


def _kept_texts(texts: list[bytes], firsts: list, bitmap: np.ndarray, words: int) -> list[tuple[int, int, str]]:
    windows = Windows(texts, words)
    starts, a = windows.doubtful(bitmap)

    def within(text: np.ndarray, window: np.ndarray) -> np.ndarray:
        return mix(window + text.astype(np.uint64) * ODD)

    here = within(windows.text[starts], a)
    lists = [np.asarray([] if f is None else f, np.int64).astype(np.uint64) for f in firsts]
    known = within(np.repeat(np.arange(len(texts)), [len(f) for f in lists]), np.concatenate(lists))
    own = np.zeros(len(starts), bool)
    own[np.unique(here, return_index=True)[1]] = True  # a later place in the same text is a repeat
    repeats = starts[~(own & np.isin(here, known))]
    change = np.zeros(len(windows.hashes) + 1, np.int64)
    change[repeats] += 1
    change += -np.bincount(repeats + words, minlength=len(change))
    kept = np.cumsum(change[:-1]) == 0
    rows = []
    for text, i, j in zip(texts, windows.flat.bounds, windows.flat.bounds[1:]):
        left = int(kept[i:j].sum())
        rows.append((j - i, j - i - left, b" ".join(compress(text.split(), kept[i:j].tobytes())).decode("utf-8")))
    return rows


def _removal(bitmap, words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = opened(bitmap)
        for batch in batches:
            rows = []
            for texts in chunks(batch["text"]):
                firsts = batch["firsts"].iloc[len(rows): len(rows) + len(texts)].tolist()
                rows += _kept_texts(texts, firsts, marks, words)
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"], index=batch.index)
            yield pd.concat([batch.drop(columns=["text", "firsts"]), out], axis=1)

    return run


def _plain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [(text or "").encode("utf-8", "replace").split() for text in batch["text"]]
        yield pd.DataFrame({
            "n_words": [len(w) for w in words], "n_removed": 0, "kept_text": [b" ".join(w).decode("utf-8") for w in words]})


def remove_repeated_passages(docs: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``.

    A word is removed if a window of ``words`` words that covers it also
    starts earlier: in a document with a smaller id, or before in its own. All
    windows are judged on the texts as given. ``kept_text`` has the other words,
    joined by blanks.

    Null texts have no words. Rows that share an id are judged as one place in
    the order, so none of them repeats another. Rows without an id have no place:
    they keep all their words, and others don't lose any to them. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    placed = rows.where(F.col("doc_id").isNotNull())
    counters = placed.select("text").mapInPandas(_sketch(words), COUNTERS)
    bitmap = shared(spark, reached(counters, 2))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    windows = placed.mapInPandas(_windows(bitmap, words), f"a bigint, b bigint, doc_id {id_type}")
    firsts = (
        windows.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
        .groupBy("first").agg(F.collect_list("a").alias("firsts"))
    )
    joined = placed.join(firsts, F.col("doc_id") == F.col("first"), "left").select("doc_id", "text", "firsts")
    columns = "n_words bigint, n_removed bigint, kept_text string"
    out = joined.mapInPandas(_removal(bitmap, words), f"doc_id {id_type}, {columns}")
    unplaced = rows.where(F.col("doc_id").isNull()).select("text").mapInPandas(_plain, columns)
    return out.unionByName(unplaced.withColumn("doc_id", F.lit(None).cast(id_type)))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words after removing passages that stand earlier, as a digest."""
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


ship_by_value(__name__)
