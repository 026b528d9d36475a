"""Random raw entries: Spark parsing columns against the plain Python rules."""
import random

from hitlex.functions import entry as fe

import reference_impl as ref

PIECES = ["Mari", "Öö", "süda", "A", "b", "Jaan & Co", "J.M.", "It's", "Kas, jah?!", " - ", " - ", "-", "(",
          ")", "(12)", "( 45 )", "(5)", "(12345)", "(vol.2)", "(remix 2005)", "1999", " ", "  ", "\xa0", "\t",
          "@ The Sun", "& The Sun", "_", "ä", "õ", "ü", "..."]


def _random_entry(rnd):
    prefix = rnd.choice(["", "", "-07.", "-1", "-12x", "-"])
    return prefix + "".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 8)))


def test_parsing_matches_python_rules(spark):
    rnd = random.Random(20270108)
    raws = sorted({_random_entry(rnd) for _ in range(600)})
    df = spark.createDataFrame([(r,) for r in raws], "raw_entry string")
    title = fe.entry_title("raw_entry")
    out = (df.select("raw_entry", title.alias("title"), fe.parse_votes("raw_entry").alias("votes"))
           .select("*", fe.extract_artist("title").alias("artist"), fe.extract_track("title").alias("track"),
                   fe.slugify("title").alias("slug")))
    got = {r.raw_entry: (r.title, r.votes, r.artist, r.track, r.slug) for r in out.collect()}
    for raw in raws:
        t = ref.title(raw)
        assert got[raw] == (t, ref.votes(raw), ref.artist(t), ref.track(t), ref.slug(t)), repr(raw)
