"""Stages of the corpus pipeline. All texts are made up for the tests."""

import os
import random

import sentencepiece

import corpus_pipeline


def numbered(first: int, last: int) -> str:
    return " ".join(f"w{i}" for i in range(first, last))


def kept(stage, spark, rows, folder="") -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, stage(spark, docs, folder).collect()), key=str)


def test_longer_copies_are_dropped(spark):
    rows = [(1, numbered(0, 300)), (2, numbered(0, 345)), (3, numbered(0, 400))]
    assert kept(corpus_pipeline.keep_one_of_each_group, spark, rows[:2]) == rows[:1]
    assert kept(corpus_pipeline.keep_one_of_each_group, spark, rows[::2]) == rows[::2]


def test_texts_that_share_an_id_are_judged_on_their_own(spark, tmp_path):
    a, b, c, d = (numbered(first, first + 50) for first in (0, 100, 200, 300))
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (3, d), (None, a), (None, numbered(400, 450)), (None, numbered(500, 550))]
    single = [rows[i] for i in (0, 2, 4, 5, 7, 8)]
    assert kept(corpus_pipeline.keep_one_of_each_group, spark, rows) == sorted(single, key=str)

    items = [(1, c), (2, rows[7][1])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [rows[i] for i in (0, 2, 5, 8)]
    assert kept(corpus_pipeline.drop_benchmark_texts, spark, single, str(tmp_path)) == sorted(clean, key=str)


def corpus(spark, folder):
    """Made-up documents in two languages, with copies, a benchmark passage and personal data."""
    rng = random.Random(9)
    words = {"en": ["the", "of", "with", "thing", "weather"], "de": ["der", "und", "schön", "nicht", "wetter"]}
    prose = lambda lang: " ".join(rng.choices(words[lang], k=60))
    rows = [(i, prose(lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    passage = " ".join(f"question{i}" for i in range(20))
    rows += [(100, rows[0][1], "en"), (101, f"{rows[1][1]} {passage}", "de"), (102, None, "en"), (103, "12 34 !", "en")]
    rows += [(104, f"{prose('en')} write to a.b@mail.example.com", None)]
    docs = [(i, text, lang, "made up", len(text or "")) for i, text, lang in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_of_a_whole_run(spark, tmp_path):
    folder = str(tmp_path)
    corpus(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert known.columns == docs.columns
    langs = {r.doc_id: r.lang for r in known.collect()}
    assert langs.keys() == {r.doc_id for r in docs.collect()} - {102, 103} and langs[104] == "en"

    masked = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert masked[104].text.endswith("write to <email>") and masked[104].n_chars == len(masked[104].text)
    assert masked[0].text == docs.where("doc_id = 0").first().text

    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert tokens.keys() == {*range(80), 104}
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert tokens[104].token_ids == library.encode(masked[104].text) and tokens[104].n_tokens == len(tokens[104].token_ids)
    empty = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
