"""All stages of the corpus pipeline on made-up tables with odd rows and column names."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, `a.b` string, value int, `select` string"


def tables(spark, folder, rows):
    rng = random.Random(1)
    benchmark = " ".join(f"question{i}" for i in range(30))
    spark.createDataFrame(rows(rng, benchmark), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(200)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, benchmark), (2, None)], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")


def test_stages_hand_over_whole_documents(spark, tmp_path):
    def rows(rng, benchmark):
        words = [f"word{i}" for i in range(500)]
        made = [(i, " ".join(rng.choices(words, k=80)) if i % 4 else "### $$$ ### " * 20, "x", i, None)
                for i in range(200)]
        # A copy, a leak, a made-up address, a repeated id, no id, no text and an empty one.
        made += [(301, made[1][1], "x", 1, "y"), (302, f"{made[2][1]} {benchmark}", None, None, None),
                 (303, " ".join(rng.choices(words, k=80)) + " ann@example.org", "x", 1, None), made[3],
                 (None, " ".join(rng.choices(words, k=80)), "x", 1, None), (304, None, "x", 1, None),
                 (305, "", "x", 1, None)]
        return made

    tables(spark, str(tmp_path), rows)
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "a.b", "value", "select"]
        kept.append({r.doc_id for r in docs.collect()})
    assert not kept[0] & set(range(0, 200, 4)) and {1, 301, 302, 303, None} <= kept[0]
    assert kept[0] - kept[1] == {301} and kept[1] - kept[2] == {302} and kept[2] == kept[3]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[303].endswith(" [email]") and texts[5].startswith("word")
    assert sum(r.doc_id == 3 for r in docs.collect()) == 2
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept[3]


def test_pipeline_of_empty_tables(spark, tmp_path):
    tables(spark, str(tmp_path), lambda rng, benchmark: [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
