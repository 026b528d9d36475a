"""Random chart pages and lyrics blocks against what their generator put in."""
import html as htmllib
import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from hitlex.functions import text as ft
from hitlex.sources import html_dom, pages

import reference_impl as ref

WORDS = ["Mari", "Öö", "A & B", "x<y", "süda", "Jaan", "(12)", "( 7 )", "tee\xa0ka", "-", "Lõpp"]


def _random_chart(rnd):
    entries, rows = [], []
    for i in range(rnd.randint(0, 12)):
        words = [rnd.choice(WORDS) for _ in range(rnd.randint(1, 4))]
        entry = " - ".join(words)
        marked = htmllib.escape(entry, quote=False)
        if rnd.random() < 0.3:
            marked = "<b>" + marked + "</b>"
        entries.append(entry)
        if rnd.random() < 0.3:
            rows.append(f"<tr><td>{i + 1}.<td>{marked}")
        else:
            rows.append(f"<tr><td>{i + 1}.</td><td>{marked}</td></tr>\n")
    side = "<td><table><tr><td>1.</td><td>Other (9)</td></tr></table></td>" if rnd.random() < 0.5 else ""
    page = (f"<html><head><style>td{{}}</style></head><body><table><tr><td><table>{''.join(rows)}"
            f"</table></td>{side}</tr></table></body></html>")
    return page, entries


def test_random_chart_pages():
    rnd = random.Random(11)
    for _ in range(300):
        page, entries = _random_chart(rnd)
        assert html_dom.chart_cell_texts(page) == entries, page


def test_random_lyrics_cleanup_matches_python(spark):
    rnd = random.Random(5)
    parts = ["Ilus öö", "\n", " ", "*", "/*", "*/", " " * 12 + "\n", " " * 12, "menüü", "ja", "\t", "x"]
    blocks = sorted({"".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14))) for _ in range(500)})
    df = spark.createDataFrame([(b,) for b in blocks], "b string")
    got = {r.b: r.c for r in df.select("b", ft.strip_page_boilerplate(F.col("b")).alias("c")).collect()}
    for b in blocks:
        assert got[b] == ref.clean(b), repr(b)


def test_a_large_batch_of_pages_is_not_held_as_python_objects():
    page = "<style></style><table><tr><td>" + "la la " * 300 + "</td></tr></table>"
    batch = pa.array([page, None] * 4000)
    tracemalloc.start()
    texts = pages.styled_table_texts.func(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.to_pylist() == [["la la " * 300], None] * 4000
    assert peak < 2 << 20
