from pyspark.sql import functions as F

import corpus_pipeline
from loyalist.llm.preference_format import format_preferences
from tests.llm.rows import folder, words


def test_prompt_is_the_longest_common_start(spark):
    # made-up chat turns
    ask, good, bad, more = ("user", "Hi?"), ("assistant", "Hello."), ("assistant", "No."), ("user", None)
    rows = [(1, [ask, good, more, good], [ask, good, more, bad]), (2, [ask, good], [ask, good]), (3, [good], [ask]), (4, None, [ask]), (5, [ask], [ask, bad])]
    turns = "array<struct<role: string, text: string>>"
    table = spark.createDataFrame(rows, f"prompt_id long, chosen {turns}, rejected {turns}")
    found = {r["prompt_id"]: r for r in format_preferences(table).collect()}
    assert {k: r["prompt_turns"] for k, r in found.items()} == {1: 3, 2: 2, 3: 0, 4: 0, 5: 1}
    assert found[1]["prompt"] == "<|user|>\nHi?<|end|>\n<|assistant|>\nHello.<|end|>\n<|user|>\n<|end|>\n"
    assert [tuple(s) for s in found[1]["rejected_segments"]] == [("<|assistant|>\n", False), ("No.<|end|>\n", True)]
    assert found[5]["chosen_segments"] == [] and found[2]["rejected_segments"] == []
    assert [s["trained"] for s in found[3]["rejected_segments"]] == [False, False]


def test_pipeline_drops_what_each_stage_rejects(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    done = corpus_pipeline.run(spark, medium_dir)
    assert done.columns == [*docs.columns, "token_ids"]
    kept = done.select("doc_id").join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id")
    assert kept.where("quality = 0").count() <= 2
    assert 0.6 * docs.count() < done.count() < 0.95 * docs.count()
    assert done.where(F.size("token_ids") == 0).count() == 0


def test_one_of_similar_with_null_and_repeated_ids(spark):
    a, b, c = (words(k, 60) for k in (1, 2, 3))
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, c), (0, b), (2, c + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept) == [(0, b), (1, a), (2, c + " end")]


def test_pipeline_of_few_rows_and_of_none(spark):
    text = words(1, 60)
    rows = [(1, text, "en"), (2, text, "en"), (3, None, None), (4, words(2, 50), "en"), (5, words(3, 50), "en")]
    base = folder(spark, documents=rows, labels=[(1, 1), (4, 1)], benchmark=[(1, rows[4][1])])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, base).collect()} == {1, 4}
    assert corpus_pipeline.run(spark, folder(spark, documents=[], labels=[], benchmark=[])).count() == 0
