"""The whole pipeline over a small corpus made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    r = random.Random(4)
    tongues = {"en": ["the", "ing", "and", "tion", "er", "st"], "es": ["los", "que", "ión", "ando", "es", "ar"]}
    prose = lambda lang, n: " ".join("".join(r.choices(tongues[lang], k=r.randint(1, 4))) for _ in range(n))
    items = [prose("en", 30) for _ in range(3)]
    rows = []
    for i in range(60):
        lang = "en" if i % 2 else "es"
        rows.append((i, "Home | News\n" + prose(lang, 80), lang if i % 5 else None, "site"))
    rows += [(100, rows[7][1], "en", "site"), (101, rows[7][1] + " end", None, "site"), (102, prose("en", 40) + "\n" + items[1], "en", None),
             (103, "12345 ...", "en", "site"), (104, None, None, None), (105, "", "es", "x")]
    table = [(*x, len(x[1] or ""), "kept") for x in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left.append({x["doc_id"] for x in docs.collect()})
        if k < 4:
            assert docs.columns == columns and docs.where("score != 'kept'").count() == 0
    everything = {x[0] for x in rows}
    assert left[0] == left[1] == everything - {103, 104, 105}
    assert left[2] == left[1] - {100, 101}
    assert left[3] == left[4] == left[2] - {102}
    clean = spark.read.parquet(f"{tmp_path}/3").collect()
    assert all("Home" not in x["text"] and x["n_chars"] == len(x["text"]) and x["lang"] for x in clean)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(left[4])


def test_rows_that_repeat_an_id_or_everything(spark, tmp_path):
    r = random.Random(7)
    prose = lambda n: " ".join("".join(r.choices(["the", "ing", "and", "tion", "er", "st"], k=r.randint(1, 4))) for _ in range(n))
    item, near, own, twice, leak = prose(30), prose(80), prose(80), prose(80), prose(40)
    rows = [(1, near), (5, near + " end"), (5, own), (6, twice), (6, twice), (7, leak + " " + item), (7, prose(80)), (None, prose(80))]
    rows = [(i, t, "en", "site", len(t)) for i, t in rows]
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/full/documents.parquet")
    spark.createDataFrame(rows[:0], kind).write.parquet(f"{tmp_path}/empty/documents.parquet")
    for name in ("full", "empty"):
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/full/documents.parquet")
    docs = corpus_pipeline.one_of_near_duplicates(spark, docs, f"{tmp_path}/full")
    docs = corpus_pipeline.without_benchmark(spark, docs, f"{tmp_path}/full")
    left = sorted(((x["doc_id"], x["text"]) for x in docs.collect()), key=str)
    assert left == sorted(((i, t) for i, t, *_ in [rows[0], rows[2], rows[3], rows[6], rows[7]]), key=str)
    assert corpus_pipeline.run(spark, f"{tmp_path}/full").count() == 5
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
