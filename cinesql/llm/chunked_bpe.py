"""BPE encoding and decoding with reuse of chunks that documents share.

Texts are cut where a rolling hash over their last bytes takes a certain
value, so a passage is cut alike wherever it stands. The tokens of a chunk are
kept and used again when another document holds the same chunk. A cut can fall
inside a word, where tokens depend on both sides. Each join is therefore
repaired: the text around it is encoded again, out to the nearest places at
which both sides agree whatever surrounds them, a space between two ASCII
letters. If a chunk has no such place, the repair reaches on into the next.
The result equals encoding the whole text at once.

A task keeps up to CACHE_BYTES of chunks and starts afresh beyond that; this
changes the time taken, never the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesql.functions.shipping import ship_by_value
from cinesql.llm.tables import read_table

CHUNK_BYTES = 1024  # on average
CACHE_BYTES = 128 << 20
VOCABULARY = "byte_bpe_50k.json"

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes for
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE vocabulary file whose ids follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_places(data: bytes, average: int = CHUNK_BYTES) -> list[int]:
    """Where to cut: after each run of 16 bytes whose hash ends in zeros."""
    if len(data) <= 16:
        return []
    h = np.frombuffer(data, np.uint8).astype(np.uint32) * np.uint32(0x9E3779B1)
    h ^= h >> np.uint32(15)
    for width in (1, 2, 4, 8):  # hashes of runs of 2, 4, 8 and 16 bytes
        h = h[:-width] * np.uint32(0x85EBCA6B) + h[width:]
        h ^= h >> np.uint32(13)
    return (np.flatnonzero((h & np.uint32(average - 1)) == 0) + 16).tolist()


def _is_letter(byte: int) -> bool:
    return 65 <= byte <= 90 or 97 <= byte <= 122


def _first_safe(chunk: bytes) -> int:
    """The first space between two ASCII letters, or -1."""
    at = chunk.find(b" ", 1)
    while 0 < at < len(chunk) - 1:
        if _is_letter(chunk[at - 1]) and _is_letter(chunk[at + 1]):
            return at
        at = chunk.find(b" ", at + 1)
    return -1


def _last_safe(chunk: bytes) -> int:
    """The last space between two ASCII letters, or -1."""
    at = chunk.rfind(b" ", 1, -1)
    while at > 0:
        if _is_letter(chunk[at - 1]) and _is_letter(chunk[at + 1]):
            return at
        at = chunk.rfind(b" ", 1, at)
    return -1


class ChunkedEncoder:
    """Encodes and decodes texts, reusing the tokens of chunks seen before."""

    def __init__(self, encoding: tiktoken.Encoding, chunk_bytes: int = CHUNK_BYTES, cache_bytes: int = CACHE_BYTES):
        self.encoding, self.chunk_bytes, self.cache_bytes = encoding, chunk_bytes, cache_bytes
        self.special = list(encoding.special_tokens_set)
        self.known: dict[bytes, tuple[int, int, bytes]] = {}
        self.held = self.reused = 0

    def _ids(self, data: bytes) -> bytes:
        text = data.decode("utf-8")
        if any(s in text for s in self.special):
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def _chunk(self, chunk: bytes) -> tuple[int, int, bytes]:
        """The chunk's first and last safe place and the tokens between them."""
        found = self.known.get(chunk)
        if found is not None:
            self.reused += 1
            return found
        first, last = _first_safe(chunk), _last_safe(chunk)
        found = (first, last, self._ids(chunk[first:last]) if first >= 0 else b"")
        self.held += 2 * len(chunk) + len(found[2]) + 200
        if self.held > self.cache_bytes:
            self.known, self.held = {}, 0
        self.known[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        data, out, pending, start = text.encode("utf-8"), [], b"", 0
        for end in [*cut_places(data, self.chunk_bytes), len(data)]:
            chunk, start = data[start:end], end
            first, last, ids = self._chunk(chunk)
            if first < 0:
                pending += chunk
                continue
            if pending or first:
                out.append(self._ids(pending + chunk[:first]))
            out.append(ids)
            pending = chunk[last:]
        if pending:
            out.append(self._ids(pending))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``ids`` and ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the text
    that they decode to. A null text counts as empty. ``vocabulary`` is the
    path of a byte-level BPE file that every executor can read. Other columns
    are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ChunkedEncoder(load_encoding(vocabulary))
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at: at + 256]
                ids = [encoder.encode(t or "") for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    schema = docs.select("doc_id").schema.add("ids", "binary").add("decoded", "string")
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def document_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and digests of its token ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_texts(read_table(spark, root, "documents"), os.path.join(folder, VOCABULARY))
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


ship_by_value(__name__)
