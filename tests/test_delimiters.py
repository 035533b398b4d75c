import time

from pyspark.sql import functions as F

from skuforge.functions.text import delimiter_pattern, normalize_delimiter, strip_ws


def test_delimiters_are_rewritten_with_the_white_space_around_them(spark):
    cells = ["a ;b", "a; ;b", ";", " ; a;; b\t; ", "Iron low;", "nan", " nan ", "nan;", "no delimiter", "", " ", None, "a|b ; c, d"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    plain = F.nullif(F.regexp_replace(strip_ws("cell"), delimiter_pattern(";"), " | "), F.lit("nan"))
    rows = df.select(normalize_delimiter("cell", ";").alias("got"), plain.alias("expected")).collect()
    assert [r.got for r in rows] == [r.expected for r in rows]
    assert (rows[1].got, rows[4].got) == ("a |  | b", "Iron low | ")


def test_runs_of_white_space_take_no_longer_than_other_text(spark):
    # A made-up cell: 200,000 spaces between two words, which a backtracking pattern tries from each of them.
    df = spark.range(1).select(F.concat(F.lit("a;b"), F.repeat(F.lit(" "), 200_000), F.lit("c")).alias("cell"))
    begin = time.monotonic()
    assert df.select(F.length(normalize_delimiter("cell", ";"))).first()[0] == 200_006
    assert time.monotonic() - begin < 10
