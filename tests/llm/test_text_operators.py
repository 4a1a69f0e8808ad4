"""Corpus operators against plain Python on small made-up texts."""

import hashlib
import itertools
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinesql.llm import chunked_bpe, license_scan, packing, personal_data, quality_rules
from cinesql.llm.columns import running

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "x" * 50_000, "1" * 20_000, "word " * 5_000, "\U0001F680 é ß \x1c\x1d <|endoftext|>",
    "the MIT license, the mit-license; CC BY-NC 4.0", "GNU General Public License and apache LICENSE\nmit license",
    "a@b.c_d@e.f 4111 1111-1111 1111 +1 (555) 010-9999 10.0.0.256 10.0.0.1", "one two three four five six seven eight " * 3,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with a repeated row and columns named like the operators' own."""
    rows = [(i, t, "x", 1.0, 0, "y") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, score double, n_words int, hits string")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_license_places(odd_docs):
    got = by_id(license_scan.license_scan(odd_docs))
    assert len(got) == len(ODD_TEXTS)
    phrases = {p: label for label, ps in license_scan.BASE_PHRASES.items() for p in ps}
    for i, text in enumerate(ODD_TEXTS):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for p, label in phrases.items() for at in range(len(words))
                  if words[at: at + len(p.split())] == p.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert row.first_word == min((at for at, _ in places), default=None)
        assert row.last_word == max((at for at, _ in places), default=None)
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_an_altered_notice_is_found(spark):
    notice = license_scan.NOTICES["mit-notice"][0].replace("any person", "any one person")
    row = license_scan.license_scan(spark.createDataFrame([(1, "Text. " + notice)], "doc_id long, text string")).first()
    assert row.labels == "mit-notice" and row.n_base == 0 and row.score >= 0.8


def _repeated(words, k=8):
    runs = [tuple(words[i: i + k]) for i in range(len(words) - k + 1)]
    return len({j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + k)})


def test_quality_counts(spark):
    pick = random.Random(3)
    texts = [" ".join(pick.choice("ab") for _ in range(pick.randint(0, 40))) for _ in range(60)]
    texts += [None, "", "#a\n#a\n \n\n#a", "x\ty\x0bz é|"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(quality_rules.quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int")))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[i]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == _repeated(words)
        failed = len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words)
        assert row.base_failed == failed and row.kept == (not failed)  # without labels the base rules decide


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _personal(text):
    text, out = text or "", []
    out += [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
            if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        out += [f"card:{m.start()}:{m.end()}"] * (16 <= len(digits) <= 19 and _luhn(digits))
    out += [f"phone:{m.start()}:{m.end()}" for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return ",".join(out)


def test_personal_data_spans_and_masks(spark):
    pick = random.Random(1)  # invented fragments that come close to addresses and numbers
    parts = ["a", "b.c", "@", ".", "1", "255", "256", "4111111111111111", "+1", "-", " ", "é", "\U0001F680", "(", "_"]
    texts = ODD_TEXTS + ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(docs).select("doc_id", personal_data.span_list(F.col("base_spans")).alias("s")))
    assert all(got[i].s == _personal(t) for i, t in enumerate(texts))
    masked = by_id(personal_data.mask_personal_data(docs))
    assert masked[0].text is None and masked[11].text == "<email><email> <card> <phone_number> 10.0.0.256 <ip>"


def test_many_spans_in_one_text(spark):
    # Made-up addresses and numbers; the number of spans passes several of the short arrays that totals gather in.
    text = "".join(f"user{i}@mail.example é +1 (555) 010-{i:04d} 378282246310005 card, " for i in range(1_500))
    docs = spark.createDataFrame([(1, text), (2, "+1 (555) 010-0001 378282246310005 card"), (3, None)], "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(docs).withColumn("s", personal_data.span_list(F.col("base_spans"))))
    assert all(got[r.doc_id].s == _personal(r.text) for r in docs.collect())
    for row in got.values():
        every = {(s.start, s.end) for s in row.base_spans}
        assert not any(b <= s.start and e >= s.end for s in row.more_spans for b, e in list(every)[:200])
    assert [s.kind for s in got[1].more_spans].count("short_card") == 1_500 * [s.kind for s in got[2].more_spans].count("short_card")


def test_running_totals(spark):
    rows = spark.range(0, 1_100, 51).select("id", F.expr("transform(sequence(0, cast(id as int)), x -> x % 7)").alias("v"))
    rows = rows.withColumn("v", F.slice("v", F.lit(2), F.col("id").cast("int")))
    for r in rows.select("v", running(F.col("v"), lambda a, b: a + b).alias("sums"), running(F.col("v"), F.greatest).alias("tops")).collect():
        assert r.sums == list(itertools.accumulate(r.v)) and r.tops == list(itertools.accumulate(r.v, max))


def test_checksums_and_context(spark):
    texts = ["pay DE89 3704 0044 0532 0130 00 now", "pay DE88 3704 0044 0532 0130 00 now",  # made-up account numbers
             "my amex card 378282246310005", "item 378282246310005"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [s.kind for s in r.more_spans] for r in personal_data.find_personal_data(docs).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["short_card"], 3: []}


def test_chunked_encoding_is_exact(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], chunked_bpe.VOCABULARY)
    plain = Tokenizer.from_file(path)
    encoder = chunked_bpe.ChunkedEncoder(chunked_bpe.load_encoding(path), chunk_bytes=8, cache_bytes=2_000)
    pick = random.Random(2)
    texts = ["".join(pick.choices(["a", "b ", " c", " ", "\n", "'s", "é", "\U0001F680", "<|endoftext|>", "1", "of the"],
                                  k=pick.randint(0, 60))) for _ in range(500)]
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == text
    for i, row in by_id(chunked_bpe.encode_texts(odd_docs, path)).items():
        assert row.decoded == (ODD_TEXTS[i] or "")


def test_packing_keeps_every_token(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    plain, rows = Tokenizer.from_file(path), packing.pack_documents(odd_docs, path, capacity=64).collect()
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), 64))
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[a: a + 64].tobytes()) for a in range(0, len(ids), 64)]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """The smallest number of bins, by trying every bin for every piece."""
    best = len(lengths)

    def place(i: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if lengths[i] <= room:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, (*rest, room - lengths[i]))
        place(i + 1, (*rooms, capacity - lengths[i]))

    place(0, ())
    return best


def bins_of(packing_found: list, lengths: list[int], capacity: int) -> int:
    """How many bins a packing has, once it is found to be whole."""
    held = Counter()
    for filling, times in packing_found:
        assert sum(filling) <= capacity and times > 0
        held.update({n: k * times for n, k in Counter(filling).items()})
    assert held == Counter(lengths)
    return sum(times for _, times in packing_found)


def test_fewest_sequences_on_small_inputs():
    pick, better = random.Random(1), 0
    for _ in range(300):
        lengths = [pick.randint(2, 13) for _ in range(pick.randint(0, 11))]
        ours = bins_of(packing.pack(Counter(lengths), 20), lengths, 20)
        assert ours == fewest_bins(lengths, 20)
        better += ours < bins_of(packing.best_fit(Counter(lengths), 20), lengths, 20)
    assert better


def test_packing_many_pieces_ends_at_the_lower_bound():
    pick = random.Random(2)
    lengths = [min(4096, int(pick.lognormvariate(6, 1.2)) + 1) for _ in range(200_000)]
    started = time.monotonic()
    assert bins_of(packing.pack(Counter(lengths)), lengths, 4096) == -(-sum(lengths) // 4096)
    hard = [pick.randint(1300, 1500) for _ in range(2000)]  # no three of most of them fill a sequence
    assert bins_of(packing.pack(Counter(hard)), hard, 4096) >= -(-sum(hard) // 4096)
    assert time.monotonic() - started < 60


def test_round_trip_digests(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in chunked_bpe.document_round_trip(spark, root).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_license_scan_returns_every_row(spark):
    rows = [(None, "the MIT license"), (None, "the MIT license"), (1, "none"), (1, "none"), (2, None)]
    got = license_scan.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.labels) for r in got) == {(None, "mit"): 2, (1, ""): 2, (2, ""): 1}


def test_wording_ratio_equals_counts_by_hand(spark):
    # Made-up texts of which the first two are trusted.
    texts = ["good clear words here", "good words", "bad junk junk words", "junk"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 0), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.ratio for r in quality_rules.quality_rules(docs, labels).collect()}

    def grams(text: str) -> list:
        words = text.split()
        return words + list(zip(words, words[1:]))

    every, trusted = Counter(g for t in texts for g in grams(t)), Counter(g for t in texts[:2] for g in grams(t))
    prior, times = quality_rules.PRIOR, every.total() / trusted.total()
    for i, text in enumerate(texts):
        logs = [np.log((trusted[g] + prior) / (every[g] / times + prior)) for g in grams(text)]
        assert got[i] == pytest.approx(np.mean(logs))


def test_trusted_texts_stay_where_they_are(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1)], "doc_id long, quality int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more labels than Spark would send by itself
    try:
        texts = quality_rules.trusted_texts(docs, labels)
        plan = texts._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.text for r in texts.collect()) == ["a", "b"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
