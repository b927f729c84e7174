"""The corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline


def made_up_documents(r):
    """Good prose, the same with a few words changed, exact copies, and junk that repeats itself; sources differ in size."""
    words = ["".join(r.choice("abcdefghiklmnoprstu") for _ in range(r.randrange(2, 9))) for _ in range(900)]
    good, junk = [], []
    for k in range(160):
        text = [r.choice(words) for _ in range(r.randrange(80, 300))]
        good.append(" ".join(text))
        if k % 8 == 0:
            changed = [*text[:-1], "otherwise"]
            good += [" ".join(text), " ".join(changed)]
        junk.append("BUY now $$$ ### " * r.randrange(20, 60))
    rows = [(i, t, "en", r.choice(["web", "web", "web", "books", None]), len(t)) for i, t in enumerate(good + junk)]
    return rows + [(9000, None, None, None, None), (9001, "", "en", "web", 0)], len(good)


def test_stages_keep_good_documents_once(spark, tmp_path):
    rows, n_good = made_up_documents(random.Random(4))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < n_good), 0) for i, *_ in rows if i < 9000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = [r.doc_id for r in docs.collect()]
    groups = n_good - 2 * 20  # each twentieth of the good texts has two copies
    assert len(kept) == len(set(kept)) and max(kept) < n_good and 0.9 * groups <= len(kept) <= groups
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} <= set(kept)
    assert pieces.where("length > 2048 or octet_length(ids) <> 4 * length").isEmpty() and not pieces.isEmpty()
