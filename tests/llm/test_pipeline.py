"""The corpus pipeline on made-up documents with missing values, copies and personal data."""

import random

import corpus_pipeline


def test_good_documents_stay_once(spark, tmp_path):
    rng = random.Random(9)
    # Few words, so that four copies of one text change little in the corpus counts.
    good, bad = [f"good{i}" for i in range(12)], [f"JUNK{i}!!" for i in range(12)]

    def text(words: list[str]) -> str:
        return " ".join(rng.choices(words, k=80)) + "."

    docs = [(i, text(good if i % 2 else bad), "en", "s", 0) for i in range(200)]
    copied = docs[1][1]
    docs += [(None, copied, None, None, None), (None, copied, None, None, None), (500, None, "en", "s", 0), (501, copied, "en", "s", 0)]
    labels = [(i, i % 2, 0) for i in range(150)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r.doc_id for r in rows if r.piece == 0]
    assert len([i for i in kept if i in (None, 1, 501)]) == 1 and 500 not in kept
    assert len(kept) > 90 and not [i for i in kept if i is not None and i % 2 == 0]
