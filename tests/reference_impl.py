"""Plain pandas and ``re`` versions of the ingest rules and reports, written
independently of the Spark code, used as brute-force expectations."""
import re

import pandas as pd

from hitlex.sources import html_dom

SLUG_STEPS = [(" ", "_"), ("_-_", "-"), ("ö", "o"), ("õ", "o"), ("ä", "a"), ("ü", "u"), (".", "_"),
              ("@_the_sun", ""), ("&_the_sun", ""), ("_-", "-"), ("__", "_"), ("_&", "")]


def repair(s):
    if s is None or any(ord(ch) > 255 for ch in s):
        return s
    try:
        return s.encode("latin-1").decode("utf-8")
    except UnicodeDecodeError:
        return s


def current(pages):
    ok = pages[(pages.http_status == 200) & pages.html.notna()]
    ok = ok.sort_values(["page_url", "fetched_at", "fetch_id"])
    return ok.groupby("page_url", as_index=False).tail(1)


def votes(raw):
    m = re.search(r"[^(] *[0-9]{1,4} *\)$", raw)
    if not m:
        return None
    v = m.group(0).replace(")", "").strip()
    return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else None


def title(raw):
    t = re.sub(r"^-[0-9]{2}.", "", raw, flags=re.S)
    t = re.sub(r"\( *[0-9]{2,4} *\)$", "", t)
    return t.strip()


def artist(t):
    return t.rsplit(" - ", 1)[0].strip() if " - " in t else None


def track(t):
    return t.split(" - ", 1)[1].strip() if " - " in t else None


def slug(t):
    s = t.lower().strip()
    for old, new in SLUG_STEPS:
        s = s.replace(old, new)
    return "".join(ch for ch in s if ch not in ",?!'")


def entries(chart_pages, stations):
    cur = current(chart_pages)
    base = dict(zip(stations.station_id, stations.lyrics_url_base))
    rows = []
    for r in cur.itertuples():
        for i, raw in enumerate(html_dom.chart_cell_texts(repair(r.html))):
            t = title(raw)
            s = slug(t)
            rows.append((r.station_id, int(r.page_url[-4:]), i + 1, votes(raw), raw, t, artist(t), track(t),
                         s, base[r.station_id] + s))
    return pd.DataFrame(rows, columns=["station_id", "year", "rank", "votes", "raw_entry", "title", "artist",
                                       "track", "slug", "text_url"])


def clean(block):
    b = block.split("/*", 1)[0]
    b = b.rsplit("*", 1)[-1]
    return re.sub(r"^.* {12}\n {12}\n {12}", "", b, flags=re.S)


def texts(lyric_pages):
    rows = []
    for r in current(lyric_pages).itertuples():
        seen = set()
        for i, b in enumerate(html_dom.styled_table_texts(repair(r.html))):
            c = clean(b)
            if c in seen:
                continue
            seen.add(c)
            lang = "et" if re.search("[öüõä]", c.lower()) else "en"
            rows.append((r.page_url, r.fetch_id, i, c, lang))
    return pd.DataFrame(rows, columns=["page_url", "fetch_id", "node_pos", "text", "lang"])


def songs(ent, txt):
    t = txt.rename(columns={"page_url": "text_url", "fetch_id": "doc_id"})
    return ent.drop_duplicates().merge(t, on="text_url", how="left")


def song_tokens(tokens, sng):
    s = sng[sng.doc_id.notna()].rename(columns={"doc_id": "fetch_id"})
    s = s.astype({"fetch_id": "int64"})
    return tokens.merge(s[["fetch_id", "station_id", "year", "rank", "raw_entry", "title", "lang", "artist"]],
                        on="fetch_id", how="left")


def period(y):
    if pd.isna(y):
        return None
    return "1994-2005" if y <= 2005 else ("2006-2015" if y <= 2015 else None)


def content_terms(st):
    pos = st.pos_tag
    keep = ((st.lang == "et") & ~pos.isin(["punct", "conj"]) & st.lemma.notna()
            & ~st.lemma.fillna("").str.contains("[0-9]") & (pos.isin(["noun", "verb"]) | pos.str.contains("adj")))
    k = st[keep].sort_values(["year", "rank", "station_id", "fetch_id", "token_pos"])
    first = k.drop_duplicates(["raw_entry", "lemma"], keep="first").copy()
    first["period"] = first.year.map(period)
    return first[["raw_entry", "lemma", "pos_tag", "year", "period", "title"]]
