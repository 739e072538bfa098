from pyspark.sql import functions as F

from textloom.functions.records import is_int32, parse_int32, split_fields
from textloom.functions.text import (anagram_key, format_set, join_fields, lower_text, punctuation_tokens,
                                     replace_pattern, upper_text, whitespace_tokens)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [r[0] for r in df.select(expr(F.col("value"))).collect()]


def test_lower_and_upper(spark):
    assert one_col(spark, ["ÉTÉ", "ΟΔΟΣ", None], lower_text) == ["été", "οδος", None]
    assert one_col(spark, ["straße", None], upper_text) == ["STRASSE", None]


def test_replace_every_match(spark):
    assert one_col(spark, ["a1b-é"], lambda c: replace_pattern(c, "[^a-z]", " ")) == ["a b  "]


def test_whitespace_tokens_keep_vertical_tab_and_nbsp(spark):
    assert one_col(spark, [" a\tb\x0bc\xa0d\fe", "", "  "], whitespace_tokens) == [["a", "b\x0bc\xa0d", "e"], [], []]


def test_punctuation_tokens(spark):
    assert one_col(spark, ['a,b (c)*"d" e.f'], punctuation_tokens) == [["a", "b", "c", "d", "e.f"]]


def test_anagram_key_sorts_code_points(spark):
    got = one_col(spark, ["Niche", "été", "", None, "b😀a😁"], anagram_key)
    assert got == ["Ncehi", "téé", "", None, "ab😀😁"]


def test_join_fields_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1, "b"), ("a", None, "b")], "x string, y int, z string")
    assert [r[0] for r in df.select(join_fields("x", "y", "z")).collect()] == ["a,1,b", "a,b"]


def test_integer_parse(spark):
    good = one_col(spark, ["+12", "-7", "007", "-0"], parse_int32)
    assert good == [12, -7, 7, 0]
    bad = one_col(spark, [" 12", "12.0", "", "2147483648", "NA", "7m", "1 2", None], is_int32)
    assert bad == [False] * 8


def test_split_fields_java_rules(spark):
    got = one_col(spark, ["a;b;;", ";;a", "", ";;;", "a;;b\r", "a;b;\r"], split_fields)
    assert got == [["a", "b"], ["", "", "a"], [], [], ["a", "", "b"], ["a", "b"]]
    collapsed = one_col(spark, ["1;a;;Acer", ";x;;y;;"], lambda c: split_fields(c, collapse_runs=True))
    assert collapsed == [["1", "a", "Acer"], ["", "x", "y"]]


def test_format_set(spark):
    df = spark.createDataFrame([(["a", "b"],)], "m array<string>")
    assert df.select(format_set("m")).first()[0] == "{a, b}"


def test_tuple_notation(spark):
    from textloom.functions.text import tuple_lines
    df = spark.createDataFrame([("cehin", [("cehin", "chien"), ("cehin", "niche")])],
                               "group string, rows array<struct<key:string,word:string>>")
    assert df.select(tuple_lines(df)).first()[0] == "cehin\t{(cehin,chien),(cehin,niche)}"


def test_parse_int_column_modes(spark):
    import pytest
    from textloom.functions.records import parse_int_column
    df = spark.createDataFrame([("+8",), ("12.0",)], "h string")
    assert [r.h for r in parse_int_column(df, "h", "drop").collect()] == [8]
    with pytest.raises(Exception, match="invalid integer"):
        parse_int_column(df, "h").collect()
