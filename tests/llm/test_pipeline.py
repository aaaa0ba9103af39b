"""The whole corpus pipeline, its stages and the grading of texts on small invented rows."""

import random

import corpus_pipeline
from strata.llm import languages, quality

PARTS = ["ka", "lo", "mi", "ra", "tu", "ne", "so", "vi"]
#: Columns that the stages use themselves, here with values of their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, row string, spans int, component_id string, text_key int, leaked int"


def invented(rng, count):
    return " ".join(rng.choice(PARTS) + rng.choice(PARTS) + rng.choice(PARTS) for _ in range(count))


def test_stages_keep_clean_documents_and_their_columns(spark, scratch_dir):
    rng = random.Random(1)
    texts = {i: invented(rng, 80) for i in range(300)}
    toxic, passage, item = range(0, 300, 5), invented(rng, 60), invented(rng, 30) + ". " + invented(rng, 6) + "."
    for i in toxic:
        texts[i] += " you grumblewort"  # a made-up insult
    texts[401], texts[402] = texts[1], texts[2] + " end"
    texts[403], texts[404] = f"{invented(rng, 40)} {passage}", f"{invented(rng, 40)}\n{passage}\n{invented(rng, 9)}"
    texts[405] = f"{invented(rng, 30)} {item} {invented(rng, 30)}"
    rows = [*texts.items(), (500, None), (501, ""), (502, " \n"), (None, invented(rng, 50)), (None, f"{invented(rng, 9)} {item}"), (None, None)]
    documents = spark.createDataFrame([(i, text, "xx", None, None, 7, "r", 8, "c", 9, 10) for i, text in rows], SCHEMA)
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch_dir))
        assert docs.columns == documents.columns, name
        assert {tuple(row)[5:] for row in docs.collect()} == {(7, "r", 8, "c", 9, 10)}
    kept = {row.doc_id: row.text for row in docs.where("doc_id is not null").collect()}
    assert set(kept) - {500, 501, 502} == set(texts) - set(toxic) - {401, 402, 405}
    assert passage in kept[403] and kept[404] == texts[404].replace(passage, "")
    assert {row.text for row in docs.where("doc_id is null").collect()} <= {rows[-3][1], None}

    packed = {row.doc_id: row.text for row in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert packed == {row.doc_id: row.text for row in docs.where("text rlike '\\\\w'").collect()}
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch_dir}/{name}.parquet").where("false").write.parquet(f"{scratch_dir}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0


def test_grades_of_texts_that_were_held_out(spark):
    rng = random.Random(2)
    # The better a text, the more of its words are long.
    rows = [(i, " ".join(rng.choice(PARTS) * (1 + (rng.random() < 0.15 + 0.35 * (i % 3))) for _ in range(80)), i % 3) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit(table, table.where("doc_id < 600").select("doc_id", "grade"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, " ?! \n"), (1003, "a" * 100_000)], "doc_id long, text string")
    graded = {row.doc_id: row for row in quality.grade(table.select("doc_id", "text").unionByName(odd), model).collect()}
    right = [round(graded[i].expected_grade) == grade for i, _, grade in rows[600:]]
    assert sum(right) / len(right) > 0.9
    assert all(row.at_least[0] >= row.at_least[1] and abs(sum(row.at_least) - row.expected_grade) < 1e-9 for row in graded.values())
    assert [graded[i].at_least for i in (1000, 1001, 1002)] == [[0, 0]] * 3


def test_ngrams_lie_within_one_text(spark):
    rows = spark.createDataFrame([("aaaa", "x"), ("bbbb", "x"), ("", "x"), ("cc", "x")], "text string, lang string").coalesce(1)
    filters = languages.fit(rows)
    alone = languages.fit(rows.where("text in ('aaaa', 'bbbb')").repartition(2, "text"))
    assert (filters.masks == alone.masks).all()
