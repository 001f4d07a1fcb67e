"""The corpus pipeline on a few documents (all made up here), stage by stage."""

import random

import corpus_pipeline


def test_each_stage_removes_its_kind_only(spark, tmp_path):
    r = random.Random(3)
    texts = [" ".join(r.choice(["sun", "moon", "star", "sky", "sea", "hill"]) + str(r.randrange(99)) for _ in range(150)) for _ in range(8)]
    item = texts[6][:200]
    docs = [(i, t) for i, t in enumerate(texts)] + [(20, texts[0].upper()), (21, texts[1] + " end"), (22, "123 !"), (23, None), (None, "no id")]
    rows = [(i, t, "en", None, None) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, frame, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        frame = spark.read.parquet(f"{tmp_path}/{number}")
        left.append({x.doc_id for x in frame.collect()})
    everything = {i for i, _ in docs}
    assert left[0] == everything - {22, 23}
    assert left[1] == left[0] - {0}
    assert left[2] == left[1] - {1}
    assert left[3] == left[2] - {6}
    assert {x.doc_id for x in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left[3]


SCHEMA = "doc_id long, text string, lang string, _found string, row int, place long"


def _through(spark, folder, docs, benchmark=()):
    """Sorted (doc_id, text length) of what each filtering stage leaves."""
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    frame, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, frame, str(folder)).write.parquet(f"{folder}/{number}")
        frame = spark.read.parquet(f"{folder}/{number}")
        assert frame.columns == ["doc_id", "text", "lang", "_found", "row", "place"]
        left.append(sorted((x.doc_id or 0, len(x.text or "")) for x in frame.collect()))
    return left


def test_rows_that_share_an_id_or_have_none_are_judged_alone(spark, tmp_path):
    """Made-up texts; rows 7 and null each hold one clean and one rejected text."""
    r = random.Random(8)

    def text(n):
        return " ".join(f"{r.choice('abcdefgh')}{r.randrange(999)}" for _ in range(n))

    clean, leaked, copied = [text(60 + i) for i in range(4)], text(40), text(3000) + "!" * 5
    rows = [(7, clean[0]), (7, leaked), (None, clean[1]), (None, leaked + " end"), (None, "12 !"), (7, "3 4")]
    rows += [(8, copied)] * 3 + [(8, clean[2]), (None, copied), (5, copied + " and one more"), (9, None), (9, "")]
    left = _through(spark, tmp_path, [(i, t, "en", "own", 1, 2) for i, t in rows], [(1, leaked)])
    kept = [(i or 0, len(t or "")) for i, t in rows]
    assert left[0] == sorted(kept[:4] + kept[6:12])
    assert left[1] == sorted(kept[:4] + [kept[6], kept[9], kept[11]])
    assert left[2] == sorted([kept[0], kept[1], kept[2], kept[6], kept[9]])
    assert left[3] == sorted([kept[0], kept[2], kept[6], kept[9]])


def test_documents_without_language_labels_stay(spark, tmp_path):
    rows = [(1, "some words", None, None, 1, 1), (2, None, None, None, 1, 1)]
    assert _through(spark, tmp_path, rows) == [[(1, 10), (2, 0)]] * 4


def test_no_documents(spark, tmp_path):
    assert _through(spark, tmp_path, []) == [[]] * 4
    assert corpus_pipeline.packed_sequences(spark, spark.read.parquet(f"{tmp_path}/3"), str(tmp_path)).count() == 0
