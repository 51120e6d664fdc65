"""The corpus pipeline from a folder's documents to token sequences."""

import random

import pytest

import corpus_pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long, row string, fingerprint int"


def written(spark, folder, rows, labels):
    spark.createDataFrame([(k, t, "en", None, len(t or ""), "kept", 1) for k, t in rows], KIND).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_documents_become_sequences(spark, tmp_path):
    rng = random.Random(4)
    words = "the of and to in is that for it was on are as with they at be this from have".split()
    good = {k: " ".join(rng.choices(words, k=80)) for k in range(400)}
    bad = {k: "".join(rng.choices("#$%&@!~^*", k=300)) for k in range(1_000, 1_400)}
    passage = " ".join(f"shared{k}" for k in range(60))
    rows = [*good.items(), *bad.items(), (500, good[0]), (501, good[1] + "\n" + passage), (502, good[2][::-1] + "\n" + passage), (503, None), (504, ""), (505, None)]
    labels = [(k, 1, 0) for k in good] + [(k, 0, 0) for k in bad]
    folder = written(spark, tmp_path, rows, labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
        assert {r.row for r in kept.collect()} == {"kept"}
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert not texts.keys() & bad.keys() and good.keys() <= texts.keys()
    assert texts[500] == ""  # its only line is a copy; of all empty texts the first stays
    assert not texts.keys() & {503, 504, 505}
    assert passage in texts[501] and passage not in texts.get(502, "")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == texts.keys()


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (2, "")]])
def test_tables_with_next_to_nothing(spark, tmp_path, rows):
    pieces = corpus_pipeline.run(spark, written(spark, tmp_path, rows, [])).collect()
    assert {r.doc_id for r in pieces} <= {1, 2} and bool(pieces) == bool(rows)
