"""Corpus operators on whole tables: sharding, duplicates, vectors, urls."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesql.llm import near_text, near_vectors, sharding, url_filter
from cinesql.llm.components import components


def test_shards_hold_whole_groups_without_gaps(spark):
    pick = random.Random(4)
    texts = [None, "", *("t" * pick.randint(0, 300) + str(pick.randint(0, 200)) for _ in range(600))]
    docs = spark.createDataFrame([(i, t, 0, 9) for i, t in enumerate(texts)], "doc_id long, text string, shard int, cell int")
    rows = sharding.assign_shards(docs, 7).collect()
    assert len(rows) == len(texts)
    shard_of = {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert shard_of.setdefault(texts[r.doc_id], r.shard) == r.shard
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(7)]
    assert max(sizes) < 1.3 * np.mean(sizes)
    for s in range(7):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.assign_shards(docs.limit(0), 7).count() == 0


def test_smallest_capacity_matches_trying_all():
    pick = np.random.default_rng(5)
    for _ in range(50):
        sizes = pick.integers(0, 20, pick.integers(1, 12))
        shards = int(pick.integers(1, 6))

        def needed(capacity, sizes=sizes):
            count, held = 1, 0
            for n in sizes:
                count, held = (count, held + n) if held + n <= capacity else (count + 1, n)
            return count

        best = next(c for c in range(int(sizes.max()), int(sizes.sum()) + 1) if needed(c) <= shards)
        assert sharding.smallest_capacity(sizes, shards) == best
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])) <= best


def test_signatures_estimate_weighted_similarity():
    pick, agree = np.random.default_rng(6), []
    for _ in range(40):
        a = pick.integers(0, 2**62, 200).astype(np.uint64)
        b = np.concatenate([a[:180], pick.integers(0, 2**62, 20).astype(np.uint64)])
        same = near_text.dart_signature(near_text.unit_strips(a), 64) == near_text.dart_signature(near_text.unit_strips(b), 64)
        agree.append(same.mean())
    assert np.mean(agree) == pytest.approx(180 / 220, abs=0.04)


def test_copies_near_and_exact(spark):
    pick = random.Random(7)
    base = [f"w{pick.randint(0, 5000)}" for _ in range(200)]
    near = [*base[:100], "changed", *base[101:]]
    other = [f"v{pick.randint(0, 5000)}" for _ in range(200)]
    texts = [" ".join(base), " ".join(other), " ".join(near), " ".join(base), None, "", "two words", "two words", "a b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bands int")
    got = {r.doc_id: r.class_id for r in near_text.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}
    kept = near_text.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 6, 8]
    assert near_text.near_duplicates(docs.limit(0)).count() == 0


def test_classes_match_comparing_all_pairs(spark):
    # One text with 0 to 12 words changed at random places, so copies lie on both sides of the threshold.
    pick = random.Random(5)
    original = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(400):
        words = list(original)
        for at in pick.sample(range(200), i % 13):
            words[at] = f"x{pick.random()}"
        texts.append(" ".join(words))
    units = [(near_text.unit_strips(near_text.shingles(t)) >> np.uint64(32)).astype("<u4").tobytes() for t in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if want[i] != want[j] and near_text.similarity(units[i], units[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    assert 1 < len(set(want)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_text.near_duplicates(docs).collect()} == dict(enumerate(want))
    # Without any class to start from, the comparison of blocks alone finds every class.
    alone = docs.select("doc_id", F.col("doc_id").alias("class_id"))
    links = near_text.links_between_classes(near_text.signed(docs), alone)
    found = {r.node: r.component for r in components(links).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == want


def test_repeated_rows_are_classed_once_each(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "d e f"), (3, None), (3, "")], "doc_id long, text string")
    got = sorted((r.doc_id, r.class_id) for r in near_text.near_duplicates(docs).collect())
    assert got == [(1, 1), (1, 1), (2, 2), (3, 3), (3, 3)]


def test_vector_links_match_all_pairs(spark):
    pick = np.random.default_rng(8)
    centre = pick.standard_normal((30, 16))
    rows = [(i, (centre[i % 30] + 0.05 * pick.standard_normal(16)).tolist(), i % 2) for i in range(300)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1), (304, rows[0][1], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, component string")
    got = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    unit = near_vectors.unit_rows([r[1] for r in rows[:300]])
    labels = np.array([r[2] for r in rows[:300]])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    assert len(got) == 305 and all(got[i].n_links == 0 and got[i].kept for i in range(300, 305))
    assert sum(got[i].n_links for i in range(300)) >= 0.9 * (near.sum() - 300)
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(300))


def test_lone_pairs_are_found_in_a_large_label(spark):
    pick = np.random.default_rng(9)
    rows = pick.standard_normal((20_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = pick.standard_normal((500, 64))
    aside -= (aside * rows[:500]).sum(axis=1, keepdims=True) * rows[:500]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows[500:1000] = 0.95 * rows[:500] + (1 - 0.95 ** 2) ** 0.5 * aside
    # One large group of near copies, and one vector of another length.
    rows[1000:5000] = rows[1000] + 0.01 * pick.standard_normal((4000, 64))
    table = spark.createDataFrame([*((i, r.tolist(), 1) for i, r in enumerate(rows)), (20_000, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    assert near_vectors.planes_and_tables(len(rows), near_vectors.THRESHOLD)[0] > 0
    found = near_vectors.near_vectors(table).cache()
    assert near_vectors.audit_recall(table, found, spark.range(0, 1000, 50).withColumnRenamed("id", "vec_id")) >= 0.95
    got = {r.vec_id: r for r in found.collect()}
    assert sum(got[i].n_links == 1 for i in range(1000)) >= 995
    assert all(got[i].n_links == 3999 and got[i].component_id == 1000 for i in range(1000, 5000))
    assert got[20_000].n_links == 0


def test_urls_and_rules(spark):
    urls = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/1?x#y", "http://a.example.com/en/2", "http://x.net/es/3",
            "http://x.net/de/3", "http://x.net", "http://y.com/en/1", "http://notexample.com/en/", "a://b://c/d", "http://x.net/es"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(r), r, v) for v, r in url_filter.RULES
                if ("." + host.lower()).endswith("." + r.split("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        assert (got[i].host, got[i].path) == (host.lower(), path)
        assert got[i].rule == (max(fits)[1] if fits else None)
        assert got[i].verdict == (max(fits)[2] if fits else "allow")


def test_a_bad_branch_is_rejected_beyond_its_examples(spark):
    rows = [(i, f"http://h.org/spam/{i}") for i in range(40)] + [(99, "http://h.org/spam/x1"), (100, "http://h.org/news/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = tuple(("block", f"h.org/spam/{i}") for i in range(2, 10))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[99].rule is None and got[99].verdict == "block" and got[100].verdict == "allow"


def test_many_sections_do_not_condemn_clean_ones(spark):
    for sections in (10, 80):
        urls = [f"http://x.net/{s}/{i}" for s in ("es", "fr") for i in range(20)]
        clean = [f"http://x.net/{chr(97 + k // 26)}{chr(97 + k % 26)}q/{i}" for k in range(sections) for i in range(3)]
        pages = spark.createDataFrame(list(enumerate(urls + clean)), "page_id long, url string")
        got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
        assert [got[i] for i in range(len(got))] == ["block"] * len(urls) + ["allow"] * len(clean)


def test_templates_of_a_host_are_never_gathered_in_one_row(spark):
    pages = spark.createDataFrame([("h", ["a", "*"], 1)] * 20, "host string, template array<string>, blocked int")
    rejected = url_filter.rejected_templates(pages)
    assert [tuple(r) for r in rejected.collect()] == [("h", ["a", "*"])]
    assert "collect_" not in rejected._jdf.queryExecution().optimizedPlan().toString()


def test_one_row_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(None, text), (None, f"{text} more"), (1, text), (2, "other"), (2, "other"), (2, "same id, other text"), (None, "alone"), (None, None), (5, "")]
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in rows], "doc_id long, text string, kept int, class_id int")
    got = near_text.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    texts = sorted((r.text or "")[:9] for r in got.collect())
    assert texts == ["", "alone", "other", "same id, ", text[:9]]
    classes = [(r.doc_id, r.class_id, r.kept) for r in near_text.near_duplicates(docs).collect()]
    assert len(classes) == len(rows) and all(not kept for i, _, kept in classes if i is None)


def test_pages_without_a_rule_follow_their_branch(spark):
    rules = (("block", "x.net/shop/ads/"), ("allow", "x.net/shop/help/"))
    urls = {f"http://x.net/shop/ads/{i}": "block" for i in range(30)} | {f"http://x.net/shop/help/{i}": "allow" for i in range(30)}
    urls |= {"http://x.net/shop/ads": "block", "http://x.net/shop/ads?page=2": "block", "http://x.net/shop/help": "allow",
             "http://x.net/shop/news": "allow", "http://x.net/blog/ads": "allow", "http://x.net": "allow", "http://y.net/shop/ads": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i][1] for i in range(len(urls))] == list(urls.values())
    assert got[60][0] is None
