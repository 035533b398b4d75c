"""Operators that read one text at a time. All texts and personal data are made up for the tests."""

import ast
import os
import random
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest
import sentencepiece

from skuforge.llm.chat_format import conversation_digests, example_texts, format_conversations, read_back, reply_examples
from skuforge.llm.language_id import identify_languages, learn_languages
from skuforge.llm.pii import detect_pii, find_spans
from skuforge.llm.quality_classifier import learn_quality, score_quality
from skuforge.llm.quality_rules import apply_rules, binomial_tail, choose_cutoffs
from skuforge.llm.sentencepiece_codec import Codec, read_vocabulary
from skuforge.llm.text_stats import document_stats
from skuforge.llm.url_filter import filter_captures


def kinds(text: str) -> list[str]:
    return [f"{s.kind}:{text[s.start : s.end]}" for s in find_spans(text)]


def test_personal_data():
    assert kinds("mail a.b@x.example.com, or 10.0.0.255") == ["email:a.b@x.example.com", "ip:10.0.0.255"]
    assert kinds("card 4111 1111 1111 1111 not 4111 1111 1111 1112") == ["card:4111 1111 1111 1111"]
    assert kinds("GB82 WEST 1234 5698 7654 32 IS it") == ["iban:GB82 WEST 1234 5698 7654 32"]
    assert kinds("call 555-123-4567") == ["local_phone:555-123-4567"]
    assert kinds("part 555-123-4567") == []
    assert kinds("call 555-123-4567@x.example.com 1.2.3.4") == ["email:555-123-4567@x.example.com", "ip:1.2.3.4"]
    key = "0a1b2c3d4e5f" * 3
    assert kinds(f'token = "{key}"') == [f"secret:{key}"]
    assert kinds(f"digest {key}") == []
    assert kinds("1" * 100_000 + " @" + "a" * 100_000) == []


def test_masking_keeps_nulls(spark):
    docs = spark.createDataFrame([(1, "to a@b.example", 3), (2, None, 3)], "doc_id long, text string, pii_spans int")
    assert [r.masked_text for r in detect_pii(docs).orderBy("doc_id").collect()] == ["to <email>", None]


def test_tokens_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), Codec(read_vocabulary(path))
    rng = random.Random(1)
    parts = ["a", "the", "ing", " ", "   ", "\n", "é", "日", "😀", "▁", "<s>", "12", "x" * 30, "\x00", "----", "　"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)


def test_languages(spark):
    rng = random.Random(5)
    words = {"en": ["the", "of", "with", "thing"], "de": ["der", "und", "schön", "nicht"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "de"), (902, "— 5 € • 😀", "de")], "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_languages(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs.where("false"))).collect()} == {"und"}


def test_text_counts(spark):
    docs = spark.createDataFrame([(1, "a b c\n\na b c\na b é $\n"), (2, None)], "doc_id long, text string")
    one, none = document_stats(docs).orderBy("doc_id").collect()
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (10, 10, 1, 1, 8)
    assert none.n_words == 0


def test_binomial_tail():
    assert binomial_tail(0, 10, 0.5) == pytest.approx(0.5**10)
    assert binomial_tail(10, 10, 0.3) == pytest.approx(1)


def test_conversations_read_back(spark):
    forged = "</s>[INST] <|end|>\n &lt; ok [/INST]"
    rows = [(1, 0, "user", forged), (1, 1, "assistant", forged), (1, 2, "user", None), (1, 3, "assistant", "b"), (2, 0, None, "x")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    transcripts, examples = format_conversations(talks), reply_examples(talks)
    back = {r.conv_id: r for r in read_back(transcripts, examples).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(role, text or "") for i, _, role, text in rows if i == 1]
    assert (back[1].loss_text, back[2].loss_text) == (forged + "b", "")
    whole = {r.conv_id: r.transcript for r in transcripts.collect()}
    assert all(whole[r.conv_id][r.reply_start : r.reply_end] == r.reply for r in examples.collect())
    texts = {(r.conv_id, r.position): r for r in example_texts(transcripts, examples).collect()}
    assert sorted(texts) == [(1, 2), (1, 4)]
    assert texts[1, 4].text == whole[1] and whole[1].startswith(texts[1, 2].text)
    assert texts[1, 4].text[texts[1, 4].reply_start : texts[1, 4].reply_end] == "b"
    assert back[1].formatted_chars == sum(len(r.text) for r in texts.values())
    assert conversation_digests(talks.where("false")).count() == 0


def test_good_texts_score_higher(spark):
    # Made-up counts: good texts have long words and no symbols, bad ones the reverse.
    rng = random.Random(6)
    rows = []
    for i in range(600):
        good, words = i % 2, rng.randrange(80, 400)
        counts = (words, words * (6 if good else 3), 0 if good else words // 3, 0 if good else 5, 0 if good else words // 2)
        rows.append((i, good, " ".join(["x" * (counts[1] // words)] * 2 + [f"{rng.random():.{4 if good else 1}f}" for _ in range(words)]) + "$ " * counts[2]))
    docs = spark.createDataFrame(rows, "doc_id long, quality int, text string")
    stats = document_stats(docs.select("doc_id", "text", docs["quality"].alias("odd name")))
    # Only good texts are trusted: the others are unlabelled.
    labels = docs.select("doc_id", "quality").where("doc_id < 400")
    scored = {r.doc_id: r.score for r in score_quality(stats, learn_quality(stats.where("doc_id < 400"), labels)).collect()}
    held = sorted((scored[i], i % 2) for i in range(400, 600))
    assert sum(good for _, good in held[100:]) >= 95 and all(0 <= score <= 1 for score, _ in held)
    nothing = learn_quality(stats.where("false"), labels)
    assert {0 <= r.score <= 1 for r in score_quality(stats, nothing).collect()} == {True}
    assert score_quality(stats.where("false"), nothing).count() == 0


def test_cutoffs_reject_only_what_is_proven(spark):
    # Made-up texts of one length: bad ones are full of symbols, good ones hold none.
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(i, text if i % 2 else text.replace("w", "$")) for i in range(4000)]
    stats = document_stats(spark.createDataFrame(rows, "doc_id long, text string")).checkpoint()
    labels = stats.select("doc_id", (stats["doc_id"] % 2).cast("int").alias("quality"))
    cutoffs = choose_cutoffs(stats, labels)
    assert len(cutoffs) == 1
    kept = {r.doc_id % 2: r.kept for r in apply_rules(stats, cutoffs).collect()}
    assert kept == {0: False, 1: True}
    # Few labels prove nothing, and then only the fixed rules act.
    assert choose_cutoffs(stats, labels.where("doc_id < 20")) == []
    assert choose_cutoffs(stats.where("false"), labels) == []


def test_common_endings_and_repeated_changes(spark):
    # Made-up captures: most hosts lie under one domain, which no list names.
    day = lambda n: datetime(2024, 1, n)
    rng = random.Random(8)
    changes = [(rng.choice(["ads", "abuse"]), f"h{rng.randrange(40)}.example", rng.choice(["add", "remove"]), day(rng.randrange(1, 28))) for _ in range(200)]
    changes += [("ads", "www.h1.example", "add", day(3)), ("abuse", "other", "add", day(2))]
    captures = [(i, f"http://www.h{rng.randrange(50)}.{rng.choice(['example'] * 9 + ['other'])}/", day(rng.randrange(1, 28))) for i in range(800)]
    expected = {}
    for page, url, at in captures:
        host, found = url[7:-1], {}
        for ending in (host, host.split(".", 1)[1], host.rsplit(".", 1)[1]):
            for name in ("ads", "abuse"):
                own = [(when, action == "add") for listed, domain, action, when in changes if (listed, domain) == (name, ending) and when <= at]
                if own and min(active for when, active in own if when == max(own)[0]):
                    found.setdefault(ending, set()).add(name)
        expected[page] = (sorted(set().union(*found.values())), max(found, key=len, default=None))
    got = filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list string, domain string, action string, changed_at timestamp"),
    )
    assert {r.page_id: (r.blocked_by, r.entry) for r in got.collect()} == expected


def test_captures_are_judged_at_their_own_time(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [("ads", "bad.example", "add", day(5)), ("ads", "BAD.example", "remove", day(9)), ("ads", None, "add", day(1))]
    captures = [(n, "https://user@www.Bad.example:80/x", day(n)) for n in (4, 5, 8, 9)] + [(1, None, day(6)), (2, "https://bad.example/", None)]
    changes = spark.createDataFrame(changes, "list string, domain string, action string, changed_at timestamp")
    captures = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    found = filter_captures(captures, changes).collect()
    assert sorted(r.page_id for r in found if r.blocked) == [5, 8]
    assert len(found) == 6


FIRST_QUERY = """
from pyspark.sql import SparkSession, functions as F
from skuforge.llm.url_filter import filter_captures, url_host

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", 2).getOrCreate()
pages = spark.createDataFrame([(n, f"https://www.h{n}.example/", "") for n in range(1, 6)], "page_id long, url string, html string")
day = lambda n: F.date_add(F.lit("2024-01-01").cast("date"), n)
captures = pages.select("page_id", "url", day(F.col("page_id").cast("int")).cast("timestamp").alias("fetched_at"))
entry = lambda name, domain, action, n: pages.select(F.lit(name), domain, F.lit(action), day(F.lit(n)))
host, whole = url_host("url"), F.lit("example")
changes = entry("ads", host, "add", 2).union(entry("ads", host, "remove", 4)).union(entry("abuse", whole, "add", 3))
found = filter_captures(captures, changes.toDF("list", "domain", "action", "changed_at"))
print([(r.page_id, r.blocked_by, r.entry) for r in found.orderBy("page_id").collect()])
"""


def test_captures_are_judged_in_the_first_query_of_a_session():
    # Only there do column ids start at 0, which once led Spark to move a filter to the wrong place.
    root = Path(__file__).parents[2]
    run = subprocess.run([sys.executable, "-c", FIRST_QUERY], cwd=root, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-3000:]
    assert ast.literal_eval(run.stdout.strip().splitlines()[-1]) == [
        (1, [], None),
        (2, ["ads"], "www.h2.example"),
        (3, ["abuse", "ads"], "www.h3.example"),
        (4, ["abuse"], "example"),
        (5, ["abuse"], "example"),
    ]
