"""Column functions over free text."""
from pyspark.sql import functions as F

from hitlex.functions import text as ft

SEP = "\n".join([" " * 12] * 3)


def _one(spark, fn, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_prefix_key(spark):
    values = ["Ilus öö ja öö tuleb.", "Ilus öö ja päev", "Õhtu on käes", "Hei\nsina seal",
              "[Refr] laul", "1234567890 a", None]
    assert _one(spark, ft.prefix_key, values) == [
        "ilus öö ja", "ilus öö ja", "htu on kä", "hei", "refr] lau", None, None]


def test_song_keys_also_start_at_the_signs_between_upper_and_lower_case(spark):
    values = ["[Refr] laul", "1 _ab c", "Ilus öö"]
    assert _one(spark, lambda c: ft.prefix_key(c, start=ft.SONG_KEY_START), values) == ["[refr] lau", "_ab c", "ilus öö"]


def test_repair_latin1_mojibake(spark):
    # Made-up damaged strings: UTF-8 text decoded once as Latin-1.
    values = ["sÃ¼da", "süda", "šokk", "plain", "Ãœks", None]
    assert _one(spark, ft.repair_latin1_mojibake, values) == ["süda", "süda", "šokk", "plain", "Ãœks", None]


def test_strip_page_boilerplate(spark):
    values = ["menu*title" + SEP + "Ilus öö/* ad */\nend", "la * la\nla", "plain text", ""]
    assert _one(spark, ft.strip_page_boilerplate, values) == ["Ilus öö", " la\nla", "plain text", ""]


def test_language_tag(spark):
    assert _one(spark, ft.language_tag, ["ÖÖ", "schön", "tere", None]) == ["et", "et", "en", None]


def test_study_period(spark):
    got = _one(spark, ft.study_period, [1990, 2005, 2006, 2015, 2016, None], "s int")
    assert got == ["1994-2005", "1994-2005", "2006-2015", "2006-2015", None, None]


def test_trim_unicode(spark):
    assert _one(spark, ft.trim_unicode, ["\xa0 a b\t\n", "x"]) == ["a b", "x"]


def test_tokens(spark):
    got = _one(spark, ft.tokens, ["Süda ja südamed, 2 ööd", "Rock'n-roll… ei?!", "", None])
    assert got == [["Süda", "ja", "südamed", ",", "2", "ööd"],
                   ["Rock'n-roll", "…", "ei", "?", "!"], [], None]


def test_count_label(spark):
    df = spark.createDataFrame([("Mari", 3), (None, 2)], "a string, n long")
    got = [r[0] for r in df.select(ft.count_label("a", "n")).collect()]
    got2 = [r[0] for r in df.select(ft.count_label("a", "n", "sõna")).collect()]
    assert got == ["Mari (3)", None] and got2 == ["Mari (3 sõna)", None]


def test_url_host(spark):
    got = _one(spark, ft.url_host, ["HTTP://WWW.A.example/x/y", "https://b.example", "nohost"])
    assert got == ["www.a.example", "b.example", None]
