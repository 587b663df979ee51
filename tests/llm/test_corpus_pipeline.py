"""Stages of the corpus pipeline on rows without an id and on repeated rows."""

import os

import corpus_pipeline
from shelfwise.llm import byte_bpe
from tests.llm.test_text_operators import prose


def test_rows_without_ids_and_repeated_rows(spark, tmp_path):
    clean, copied, leaked = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(None, clean), (7, copied), (7, copied), (9, copied), (None, copied), (None, leaked), (5, leaked + " more"), (8, prose(4, 80)), (8, prose(5, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leaked[50:300])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    found = [tuple(r) for r in single.collect()]
    assert sorted(t for _, t in found if not t.startswith(leaked)) == sorted([clean, copied, prose(4, 80), prose(5, 80)])
    assert (7, copied) in found and (None, clean) in found
    left = [tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()]
    assert sorted(map(str, left)) == sorted(str(r) for r in rows if not r[1].startswith(leaked))


def test_stages_give_their_values(spark, tmp_path):
    # The address and the benchmark passage are made up for the test.
    texts = {1: prose(1, 90), 2: prose(1, 90), 3: prose(2, 90) + " write to jo@mail.example.org", 4: prose(3, 90), 5: "12 34", 6: None, 7: ""}
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[4][100:400])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {1, 2, 3, 4}
    clean = {r.doc_id: r for r in corpus_pipeline.redact_personal_data(spark, docs, str(tmp_path)).collect()}
    assert clean[3].text == texts[3].replace("jo@mail.example.org", "[email]") and clean[3].n_chars == len(clean[3].text) and clean[1].text == texts[1]
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    decoded = byte_bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), ranks)
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == {1: texts[1], 3: clean[3].text}


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "some passage")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
