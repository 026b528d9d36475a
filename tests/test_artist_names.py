"""Artist names that contain another, against a comparison of all names."""

import random

from hitlex.plans import charts


def all_names(rows):
    entries, tracks = {}, {}
    for artist, track in rows:
        if artist is not None:
            entries[artist] = entries.get(artist, 0) + 1
            tracks.setdefault(artist, set()).add(track.lower())
    out = []
    for a in entries:
        for b in entries:
            x, y = a.lower().split(), b.lower().split()
            if a != b and any(x[i:i + len(y)] == y for i in range(len(x) - len(y) + 1)):
                if x != y or (-entries[b], b) < (-entries[a], a):
                    out.append((a, b, entries[a], entries[b], len(tracks[a] & tracks[b])))
    return sorted(out)


def test_pairs_equal_a_comparison_of_all_names(spark):
    # Invented names of few words, so that many contain each other, also twice and in other cases.
    rnd = random.Random(5)
    words = ["Anna", "Ann", "&", "anna", "Öö", "ja", "ÖÖ"]
    rows = [(" ".join(rnd.choices(words, k=rnd.randint(1, 4))), rnd.choice(["Laul", "laul", "Sun", "Öö"])) for _ in range(300)]
    rows += [("Anna Öö", "Sun"), (None, "x"), ("Hot", "Laul")]
    df = spark.createDataFrame(rows, "artist string, track string")
    got = sorted(map(tuple, charts.artist_name_variants(df).collect()))
    assert got == all_names(rows) and len(got) > 100
    assert not any(a == "Anna" and b == "Ann" for a, b, *_ in got)
