"""The corpus pipeline: every stage on odd rows, and all of them on a small corpus with planted faults."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_odd_rows import DDL, ROWS

rnd = random.Random(5)
VOCABULARY = ["".join(rnd.choice("abcdeilnorst") for _ in range(rnd.randint(3, 9))) for _ in range(3000)]
CLASHING = ("Score", "predicted", "n_lines", "N_DROPPED", "fingerprint", "n_words", "n_hit", "items", "spans")


def words(n):
    return " ".join(rnd.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Tables of made-up texts: clean ones, insults, a shared line, near copies and a leaked question."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    question, notice = words(20), "please accept the cookies of this page"
    texts = {i: words(80) for i in range(60)}
    texts |= {i: f"{words(60)} you worthless disgusting vermin {words(10)}" for i in range(100, 140)}
    texts |= {i: f"{words(50)}\n{notice}\n{words(50)}" for i in range(200, 205)}
    original = words(400)
    texts |= {300: original, 301: original, 302: original + " end"}
    texts[400] = f"{words(40)} {question} {words(40)}"
    docs = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in texts.items()]
    write = lambda rows, ddl, name: spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    write(docs, DDL, "documents")
    write([(1, question)], "item_id long, text string", "benchmark")
    write([(i, 1, int(100 <= i < 140)) for i in texts if i < 140], "doc_id long, quality int, toxic int", "labels")
    return folder, texts, notice


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_rows(spark, tables, name, stage):
    folder = tables[0]
    docs = spark.createDataFrame(ROWS, DDL)
    if stage is not corpus_pipeline.mix_sources:
        wide = docs.withColumns({c: F.lit("x") for c in (*CLASHING, "copy")})
        kept = stage(spark, wide, folder)
        assert kept.columns == wide.columns
        rows = kept.collect()
        assert {r.doc_id for r in rows} >= {1, 2, 5}
        # Columns that the stage knows nothing of come through unchanged.
        assert all(r[c] == "x" for r in rows for c in (*CLASHING, "copy"))
    else:
        rows = stage(spark, docs.withColumns({c: F.lit("x") for c in ("copy", "Size", "taken")}), folder).collect()
        assert {r.doc_id for r in rows} >= {5} and all(r.text for r in rows)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_planted_faults_are_gone(spark, tables):
    folder, texts, notice = tables
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert not ids & set(range(100, 140)) and 400 not in ids and len(ids & {300, 301, 302}) <= 1
    assert {r.doc_id for r in rows if notice in r.text} <= {204}
    assert all(r.n_chars == len(r.text) for r in rows)
    before = corpus_pipeline.drop_contaminated(
        spark, corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder), folder)
    assert {r.doc_id for r in before.select("doc_id").collect()} == set(texts) - set(range(100, 140)) - {400}
