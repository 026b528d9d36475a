"""Chart entry parsing rules, one raw entry at a time."""
import pytest

from hitlex.functions import entry as fe

# raw entry, title, votes, artist, track, slug (with the original study's presets)
CASES = [
    ("Öökull - Süda põleb (123)", "Öökull - Süda põleb", 123, "Öökull", "Süda põleb", "ookull-suda_poleb"),
    ("-07.Mari - Tänav ( 45 )", "Mari - Tänav", 45, "Mari", "Tänav", "mari-tanav"),
    ("Mari - Uni (5)", "Mari - Uni (5)", None, "Mari", "Uni (5)", "mari-uni_(5)"),
    ("Mari - Uni (12345)", "Mari - Uni (12345)", 12345, "Mari", "Uni (12345)", "mari-uni_(12345)"),
    ("Mari - Uni (remix 2005)", "Mari - Uni (remix 2005)", None, "Mari", "Uni (remix 2005)",
     "mari-uni_(remix_2005)"),
    ("Mari - Uni (1999)", "Mari - Uni", 1999, "Mari", "Uni", "mari-uni"),
    ("Mari - Uni (vol.2)", "Mari - Uni (vol.2)", None, "Mari", "Uni (vol.2)", "mari-uni_(vol_2)"),
    ("A - B - C (10)", "A - B - C", 10, "A - B", "B - C", "a-b-c"),
    ("Nimetu (20)", "Nimetu", 20, None, None, "nimetu"),
    ("Vaiko Eplik Ja Eliit - Laul (77)", "Vaiko Eplik - Laul", 77, "Vaiko Eplik", "Laul", "vaiko_eplik-laul"),
    ("Terminaator & Mari - Kas, jah?! (300)", "Terminaator & Mari - Kas, jah?!", 300, "Terminaator",
     "Kas, jah?!", "terminaator_mari-kas_jah"),
    ("Jaan & The Sun - It's (88)", "Jaan & The Sun - It's", 88, "Jaan & The Sun", "It's", "jaan-its"),
    ("J.M. - Oi... ei (15)", "J.M. - Oi... ei", 15, "J.M.", "Oi... ei", "j_m-oi__ei"),
    ("Šokk - Žest (11)", "Šokk - Žest", 11, "Šokk", "Žest", "šokk-žest"),
    # Odd rows of stored charts: a no-break space after the bracket keeps the
    # number in the title and gives no votes; doubled spaces around the dash.
    ("Le Möse & Weaboo - Tän (610)\xa0", "Le Möse & Weaboo - Tän (610)", None, "Le Möse & Weaboo",
     "Tän (610)", "le_mose_weaboo-tan_(610)"),
    ("Nerul  -  Rela (3)", "Nerul  -  Rela (3)", None, "Nerul", "Rela (3)", "nerul-_rela_(3)"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "raw_entry string")
    title = fe.entry_title("raw_entry")
    out = (df.select("raw_entry", title.alias("title"), fe.parse_votes("raw_entry").alias("votes"))
           .select("*", fe.extract_artist("title").alias("artist"),
                   fe.extract_track("title").alias("track"), fe.slugify("title").alias("slug")))
    return {r["raw_entry"]: r for r in out.collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_entry_rules(parsed, case):
    raw, title, votes, artist, track, slug = case
    r = parsed[raw]
    assert (r["title"], r["votes"], r["artist"], r["track"], r["slug"]) == (title, votes, artist, track, slug)


def test_known_names_are_unified_unless_lists_are_empty(spark):
    df = spark.createDataFrame([("Vaiko Eplik Ja Eliit - Laul (77)",), ("Terminaator & Mari - X (3)",)],
                               "raw_entry string")
    known = df.select(fe.entry_title("raw_entry").alias("t")).select("t", fe.extract_artist("t").alias("a")).collect()
    assert [(r.t, r.a) for r in known] == [("Vaiko Eplik - Laul", "Vaiko Eplik"),
                                          ("Terminaator & Mari - X (3)", "Terminaator")]
    plain = df.select(fe.entry_title("raw_entry", ()).alias("t")).select("t", fe.extract_artist("t", ()).alias("a"))
    assert [(r.t, r.a) for r in plain.collect()] == [("Vaiko Eplik Ja Eliit - Laul", "Vaiko Eplik Ja Eliit"),
                                                    ("Terminaator & Mari - X (3)", "Terminaator & Mari")]


def test_alias_replaces_first_occurrence_only(spark):
    df = spark.createDataFrame([("a.b a.b",)], "s string")
    got = df.select(fe.apply_aliases("s", (("a.b", "$x"),)).alias("s")).first().s
    assert got == "$x a.b"


def test_year_from_url(spark):
    df = spark.createDataFrame([("http://x/?aasta=1999",), ("http://x/?aasta=19x9",), (None,)], "u string")
    assert [r.y for r in df.select(fe.year_from_url("u").alias("y")).collect()] == [1999, None, None]


def test_fold_diacritics_and_text_url(spark):
    df = spark.createDataFrame([("Öö-õäü šž", "http://l/")], "s string, b string")
    r = df.select(fe.fold_diacritics("s").alias("f"), fe.text_url("s", "b").alias("u")).first()
    # Only the four lower-case letters fold; upper case, š and ž stay.
    assert r.f == "Öo-oau šž" and r.u == "http://l/Öö-õäü šž"
