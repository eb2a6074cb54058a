"""The whole pipeline on small made-up documents, with columns that its stages use names of."""

import numpy as np

import corpus_pipeline
from subsight.session import materialize

RNG = np.random.default_rng(8)
GOOD = [f"word{i}" for i in range(300)]
BAD = [f"junk{i}" for i in range(40)]


def text(words: list[str], n: int) -> str:
    return " ".join(RNG.choice(words, n))


def tables(spark, folder, labelled=True):
    leak = text(GOOD, 40)
    rows = [(i, text(BAD if i % 3 == 0 else GOOD, 60)) for i in range(150)]
    rows += [(200, rows[1][1]), (201, rows[1][1] + " end"), (202, text(GOOD, 30) + " " + leak + " " + text(GOOD, 30)), (203, None), (204, "")]
    docs = [(i, t, "en", "a", 1, "own", -1.0, "mine", None) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score string, probability double, "
                                "topic string, `odd name` int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 != 0), 0) for i in range(120)] if labelled else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_what_it_should_and_keeps_all_columns(spark, tmp_path):
    folder = str(tmp_path)
    tables(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        assert docs.where("score = 'own' AND probability = -1 AND topic = 'mine'").count() == docs.count()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    good = kept["quality classifier"]
    assert {1, 200, 201, 202} <= good and not any(i % 3 == 0 for i in good if i < 150)
    assert good - kept["near duplicates"] - {203, 204} == {200, 201}
    assert kept["near duplicates"] - kept["benchmark decontamination"] == {202}
    digests = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in digests.collect()} == kept["mixing"] <= kept["benchmark decontamination"]


def test_without_labels_the_classifier_rejects_nothing(spark, tmp_path):
    folder = str(tmp_path)
    tables(spark, folder, labelled=False)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, folder).count() == docs.count()
