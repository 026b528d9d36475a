"""Token and vocabulary plans: linking analyser tokens to songs, content terms,
word reports, lexicon checks and the lexicon-based stand-in analyser.

Token tables are the largest inputs.  The plans filter and project tokens
before every join, collapse tokens to distinct keys before joining them to
pages, and join the lexicon and top-k lists (bounded sides) by broadcast.
Distinct counts run as two-step aggregates, so a hot lemma such as ``ja``
(about a tenth of all tokens) is combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlex.functions import text as ft
from hitlex.operators.joins import split_hot_key_join
from hitlex.operators.rows import complete_grid, keep_first, top_k
from hitlex.operators.term_lists import fetch_terms, once_each
from hitlex.operators.token_packs import packed_tokens, token_rows
from hitlex.session import work_root

SONG_TOKEN_COLUMNS = ("fetch_id", "token_pos", "word", "lemma", "pos_tag", "station_id", "year",
                      "rank", "raw_entry", "title", "lang")
CONTENT_TERM_COLUMNS = ("raw_entry", "lemma", "pos_tag", "year", "period", "title")
FIRST_PERIOD, SECOND_PERIOD = ft.STUDY_PERIODS[0][1], ft.STUDY_PERIODS[1][1]


# -- token tables ---------------------------------------------------------------

def dedupe_tokens(tokens: DataFrame) -> DataFrame:
    """One row per ``(fetch_id, token_pos)``: the smallest ``(word, lemma, pos_tag)``
    with NULL last, and the number of copies."""
    return token_rows(packed_tokens(tokens))


def link_tokens(tokens: DataFrame, songs: DataFrame, extra=()) -> DataFrame:
    """Tokens joined to the songs whose lyrics fetch they were analysed from.

    A token gets one row per matching song row and a single row with NULL song
    columns when none matches.  ``extra`` song columns (such as ``artist``) are
    carried along for reports that need them.
    """
    song_cols = ["station_id", "year", "rank", "raw_entry", "title", "lang", *extra]
    s = (songs.filter(F.col("doc_id").isNotNull())
         .select(F.col("doc_id").alias("fetch_id"), *song_cols))
    t = tokens.select("fetch_id", "token_pos", "word", "lemma", "pos_tag")
    # The song rows of one fetch are the chart appearances of one song, so a fetch
    # is never hot on both sides; a fetch with very many tokens is split by
    # adaptive skew-join handling.
    return t.join(s, "fetch_id", "left").select(*SONG_TOKEN_COLUMNS, *extra)


def link_tokens_by_prefix(tokens: DataFrame, songs: DataFrame) -> DataFrame:
    """Tokens joined to songs on the key of the first ten characters of the lyrics.

    This is how the analysed tokens were linked originally; texts with equal
    keys receive each other's tokens (see :func:`prefix_collisions`), and a text
    that starts with ``[`` keeps the bracket in its song key, so its own tokens,
    whose key starts at a letter, don't meet it.  A key
    shared by many texts (such as a common first line) multiplies its tokens by
    its songs, so hot keys are split over several tasks.
    """
    t = tokens.select("fetch_id", "token_pos", ft.prefix_key("text_prefix").alias("prefix_key"),
                      "lemma", "pos_tag")
    s = (songs.filter(F.col("text").isNotNull())
         .select(ft.prefix_key("text", start=ft.SONG_KEY_START).alias("prefix_key"), "station_id", "year", "rank",
                 "raw_entry", "lang")
         .filter(F.col("prefix_key").isNotNull()))
    return split_hot_key_join(t, s, "prefix_key", "left").select(
        "fetch_id", "token_pos", "prefix_key", "lemma", "pos_tag", "station_id", "year", "rank",
        "raw_entry", "lang")


def prefix_collisions(tokens: DataFrame, lyric_pages: DataFrame) -> DataFrame:
    """Prefix keys carried by tokens of two or more different lyrics pages."""
    per_fetch = (tokens.select(ft.prefix_key("text_prefix").alias("prefix_key"), "fetch_id")
                 .filter(F.col("prefix_key").isNotNull())
                 .groupBy("prefix_key", "fetch_id").agg(F.count(F.lit(1)).alias("n")))
    pages = lyric_pages.select("fetch_id", "page_url")
    return (per_fetch.join(pages, "fetch_id", "left").groupBy("prefix_key").agg(
        F.count_distinct("page_url").alias("pages"),
        F.count(F.lit(1)).alias("fetches"),
        F.sum("n").alias("tokens"))
        .filter(F.col("pages") >= 2))


# -- content terms and word reports ----------------------------------------------

def content_terms(song_tokens: DataFrame, lang: str = "et") -> DataFrame:
    """Distinct content lemmas (nouns, verbs, adjectives) per song of one language.

    The song is its raw chart entry, so a song re-entering with other votes
    counts again; the first token by chart position fixes the part of speech.
    """
    pos = F.col("pos_tag")
    keep = ((F.col("lang") == lang) & ~pos.isin("punct", "conj") & ~ft.has_ascii_digit("lemma")
            & (pos.isin("noun", "verb") | pos.contains("adj")))
    first = keep_first(song_tokens.filter(keep), ["raw_entry", "lemma"],
                       ["year", "rank", "station_id", "fetch_id", "token_pos"],
                       ["pos_tag", "year", "title"])
    return first.select("raw_entry", "lemma", "pos_tag", "year",
                        ft.study_period("year").alias("period"), "title")


def _only_fetch(*keys: str) -> Column:
    """Whether a song has a single row, in a table with one row for each song and fetch of its lyrics."""
    return F.count(F.lit(1)).over(Window.partitionBy(*keys)) == 1


def content_terms_from(tokens: DataFrame, songs: DataFrame, lang: str = "et") -> DataFrame:
    """:func:`content_terms` of the fetch-linked tokens, with the lemmas of a fetch moved as one list.

    All tokens of a fetch meet the same song rows, so the first token by
    ``(year, rank, station_id, fetch_id, token_pos)`` is always a fetch's
    first token of the lemma.  Most songs have their lyrics from one fetch, and their lists don't move again.
    """
    pos = F.col("pos_tag")
    keep = (~pos.isin("punct", "conj") & ~ft.has_ascii_digit("lemma")
            & (pos.isin("noun", "verb") | pos.contains("adj")))
    found = fetch_terms(tokens.filter(keep).select("fetch_id", "lemma", "token_pos", "pos_tag"))
    s = (songs.filter(F.col("doc_id").isNotNull() & (F.col("lang") == lang))
         .groupBy(F.col("doc_id").alias("fetch_id"), "raw_entry")
         .agg(F.min(F.struct("year", "rank", "station_id", "title")).alias("first"))
         .select("fetch_id", "raw_entry", "first.*", _only_fetch("raw_entry").alias("alone")))
    first = once_each(found.join(s, "fetch_id"), ["raw_entry"], ["year", "rank", "station_id", "fetch_id"], "alone")
    return first.select("raw_entry", "year", "title", F.inline("terms")).select(
        "raw_entry", "lemma", "pos_tag", "year", ft.study_period("year").alias("period"), "title")


def term_pos_frequency(terms: DataFrame) -> DataFrame:
    return terms.groupBy("lemma", "pos_tag").agg(F.count(F.lit(1)).alias("n"))


def term_period_frequency(terms: DataFrame) -> DataFrame:
    return terms.groupBy("lemma", "period").agg(F.count(F.lit(1)).alias("n"))


def top_terms(terms: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nouns and adjectives found in the most songs."""
    counts = (terms.filter(F.col("pos_tag") != "verb")
              .groupBy("lemma").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, [F.desc("n"), F.asc("lemma")], k, position="pos").select("pos", "lemma", "n")


def word_clouds(terms: DataFrame, min_freq: int = 5, max_words: int = 200) -> DataFrame:
    """Noun and adjective clouds: songs per lemma and part of speech, scaled to 0.2-4."""
    counts = term_pos_frequency(terms).filter(F.col("n") >= min_freq)
    order = [F.desc("n"), F.asc("lemma"), F.asc("pos_tag")]
    nouns = top_k(counts.filter(F.col("pos_tag") == "noun"), order, max_words)
    adjs = top_k(counts.filter(~F.col("pos_tag").isin("noun", "verb")), order, max_words)
    both = (nouns.withColumn("kind", F.lit("noun"))
            .unionByName(adjs.withColumn("kind", F.lit("adj"))))
    # At most 2 * max_words rows reach this window.
    top = F.max("n").over(Window.partitionBy("kind"))
    return both.select("kind", "lemma", "pos_tag", "n", (0.2 + 3.8 * F.col("n") / top).alias("weight"))


def rank_shift(terms: DataFrame, k: int = 20) -> DataFrame:
    """Bump-chart ranks of the top ``k`` nouns and adjectives in each period.

    The period counts include every part of speech of those lemmas.
    """
    top = top_terms(terms, k).select("lemma")
    counts = (terms.filter(F.col("period").isNotNull())
              .join(F.broadcast(top), "lemma", "left_semi")
              .groupBy("lemma", "period").agg(F.count(F.lit(1)).alias("n")))
    # At most k rows per period reach these windows.
    asc = Window.partitionBy("period").orderBy("n", "lemma")
    ranked = counts.withColumn("rank_asc", F.row_number().over(asc))
    size = F.count(F.lit(1)).over(Window.partitionBy("period"))
    return ranked.select("lemma", "period", "n", "rank_asc",
                         (size - F.col("rank_asc") + 1).cast("int").alias("rank"))


def lemma_year_trend(terms: DataFrame, k: int = 20) -> DataFrame:
    """Songs per year of each top lemma, 0 in years where it does not occur.

    One aggregate per lemma, year and verb flag feeds the top list, the year
    domain and the counts.  The domain is read by a scalar subquery, which
    adaptive execution may plan differently from the main query and so
    recompute the content terms; the aggregate (one row per lemma, year and
    flag) is therefore checkpointed to the shared checkpoint folder first.
    """
    work_root(terms.sparkSession)  # makes sure a checkpoint folder is set
    agg = (terms.groupBy("lemma", "year", (F.col("pos_tag") == "verb").alias("is_verb"))
           .agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    noun_adj = (agg.filter(~F.col("is_verb")).groupBy("lemma").agg(F.sum("n").alias("n")))
    top = top_k(noun_adj, [F.desc("n"), F.asc("lemma")], k).select("lemma")
    counts = (agg.join(F.broadcast(top), "lemma", "left_semi")
              .groupBy("lemma", "year").agg(F.sum("n").alias("n")))
    return complete_grid(counts, "lemma", "year", "n", rows=top, columns=agg.select("year"))


def period_vocabulary_shift(terms: DataFrame, min_n: int = 5, k: int = 50) -> DataFrame:
    """Lemmas whose share of songs changed most between the two study periods."""
    p = terms.filter(F.col("period").isNotNull())
    songs_p = p.groupBy("period").agg(F.count_distinct("raw_entry").alias("songs_p"))
    counts = p.groupBy("lemma", "period").agg(F.count(F.lit(1)).alias("n"))
    # One row per period: the broadcast side is bounded by the number of periods.
    shares = counts.join(F.broadcast(songs_p), "period").withColumn(
        "share", F.col("n") / F.col("songs_p"))
    wide = shares.groupBy("lemma").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("period") == FIRST_PERIOD, F.col("share"))).alias("s1"),
        F.sum(F.when(F.col("period") == SECOND_PERIOD, F.col("share"))).alias("s2"))
    out = (wide.filter(F.col("total") >= min_n)
           .select("lemma", F.coalesce("s1", F.lit(0.0)).alias("share_1"),
                   F.coalesce("s2", F.lit(0.0)).alias("share_2"))
           .withColumn("delta", F.col("share_2") - F.col("share_1")))
    return top_k(out, [F.desc(F.abs(F.col("delta"))), F.asc("lemma")], k)


# -- vocabulary -----------------------------------------------------------------

def vocabulary_tokens(song_tokens: DataFrame, lang: str = "et", excluded_titles=()) -> DataFrame:
    """Tokens counted for vocabulary sizes: one language, no punctuation, lemmas
    without ASCII digits, and none of the ``excluded_titles`` (songs whose lyrics
    are known to be incomplete)."""
    keep = ((F.col("lang") == lang) & (F.col("pos_tag") != "punct") & F.col("lemma").isNotNull()
            & ~ft.has_ascii_digit("lemma"))
    if excluded_titles:
        keep = keep & ~F.col("title").isin(list(excluded_titles))
    return song_tokens.filter(keep)


def vocabulary_sizes(vocab_tokens: DataFrame, keys=("year", "title")) -> DataFrame:
    """``vocab_size``, the distinct lemmas, of each song by its ``keys``."""
    return vocab_tokens.groupBy(*keys).agg(F.count_distinct("lemma").alias("vocab_size"))


def vocabulary_sizes_from(tokens: DataFrame, songs: DataFrame, lang: str = "et", excluded_titles=(),
                          keys=("year", "title")) -> DataFrame:
    """:func:`vocabulary_sizes` of the fetch-linked tokens that :func:`vocabulary_tokens`
    selects, with the lemmas of a fetch moved as one list.

    The lists of a song move again only if it has lyrics from several fetches; otherwise their length does.
    """
    keep = (F.col("pos_tag") != "punct") & F.col("lemma").isNotNull() & ~ft.has_ascii_digit("lemma")
    cond = F.col("doc_id").isNotNull() & (F.col("lang") == lang)
    if excluded_titles:
        cond = cond & ~F.col("title").isin(list(excluded_titles))
    s = (songs.filter(cond).select(F.col("doc_id").alias("fetch_id"), *keys).distinct()
         .select("fetch_id", *keys, _only_fetch(*keys).alias("alone")))
    found = fetch_terms(tokens.filter(keep).select("fetch_id", "lemma")).join(s, "fetch_id").select(
        *keys, F.when(F.col("alone"), F.size(F.array_distinct("terms.lemma"))).otherwise(0).alias("counted"),
        F.when(F.col("alone"), F.slice("terms", 1, 0)).otherwise(F.col("terms")).alias("terms"))
    return once_each(found, keys).groupBy(*keys).agg(F.sum(F.size("terms") + F.col("counted")).alias("vocab_size"))


def _vocab_order(desc: bool = True):
    if desc:
        return [F.desc("vocab_size"), F.asc("year"), F.asc("title")]
    return [F.asc("vocab_size"), F.desc("year"), F.desc("title")]


def vocabulary_report(vocab_tokens: DataFrame, top: int = 3, bottom: int = 1) -> DataFrame:
    """Distinct lemmas per year and title, the extremes tagged and labelled."""
    return labelled_sizes(vocabulary_sizes(vocab_tokens), top, bottom)


def labelled_sizes(sizes: DataFrame, top: int = 3, bottom: int = 1) -> DataFrame:
    """Vocabulary sizes per year and title, the extremes tagged and labelled."""
    head = top_k(sizes, _vocab_order(True), top).select(
        F.col("year").alias("_hy"), F.col("title").alias("_ht"), F.lit(True).alias("_max"))
    tail = top_k(sizes, _vocab_order(False), bottom).select(
        F.col("year").alias("_ty"), F.col("title").alias("_tt"), F.lit(True).alias("_min"))
    # Both sides hold at most top or bottom rows.
    tagged = (sizes
              .join(F.broadcast(head), sizes["year"].eqNullSafe(F.col("_hy"))
                    & sizes["title"].eqNullSafe(F.col("_ht")), "left")
              .join(F.broadcast(tail), sizes["year"].eqNullSafe(F.col("_ty"))
                    & sizes["title"].eqNullSafe(F.col("_tt")), "left"))
    extreme = (F.when(F.col("_max"), F.lit("max")).when(F.col("_min"), F.lit("min"))
               .otherwise(F.lit("other")))
    tagged = tagged.withColumn("extreme", extreme)
    label = F.when(F.col("extreme") != "other", ft.count_label("title", "vocab_size", "sõna"))
    return tagged.select("year", "title", "vocab_size", "extreme", label.alias("label"))


def vocabulary_extremes(report: DataFrame, top: int = 3, bottom: int = 1) -> DataFrame:
    """The first ``top`` and last ``bottom`` rows of the report, stacked."""
    cols = ["year", "title", "vocab_size", "extreme"]
    head = top_k(report, _vocab_order(True), top).select(*cols)
    tail = top_k(report, _vocab_order(False), bottom).select(*cols)
    return head.unionByName(tail)


def artist_vocabulary(sizes: DataFrame) -> DataFrame:
    """Mean and largest vocabulary of each artist's songs, from their sizes by artist and title."""
    return sizes.groupBy("artist").agg(
        F.count(F.lit(1)).alias("songs"), F.avg("vocab_size").alias("mean_vocab"),
        F.max("vocab_size").alias("max_vocab"))


# -- corpus-wide lemma statistics -----------------------------------------------

def corpus_top_lemmas(tokens: DataFrame, lyric_pages: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` lower-cased lemmas found on the most distinct lyrics pages.

    The lemmas of a fetch move as one list, and are counted once each page has every lemma once.
    """
    keep = (F.col("lemma").isNotNull() & (F.col("pos_tag") != "punct") & ft.has_letter("lemma")
            & ~ft.has_ascii_digit("lemma"))
    found = fetch_terms(tokens.filter(keep).select("fetch_id", F.lower("lemma").alias("lemma")))
    urls = lyric_pages.filter(F.col("page_url").isNotNull()).select("fetch_id", "page_url")
    counts = (once_each(found.join(urls, "fetch_id").select("page_url", "terms"), ["page_url"])
              .select(F.inline("terms")).groupBy("lemma").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, [F.desc("n"), F.asc("lemma")], k, position="pos").select("pos", "lemma", "n")


def approx_distinct(c, lg_config_k: int = 16):
    """Mergeable HLL sketch estimate of distinct values.  Small sets are kept as
    exact hash lists; large ones have a relative error near 1.04 / 2**(lg_config_k / 2)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))


def approx_lemma_songs(tokens: DataFrame, lyric_pages: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct lyrics pages per lemma, from mergeable HLL sketches."""
    keep = F.col("lemma").isNotNull() & (F.col("pos_tag") != "punct")
    # One row per lemma and fetch before meeting the pages, combined map-side.
    t = tokens.filter(keep).select("lemma", "fetch_id").distinct()
    return (t.join(lyric_pages.select("fetch_id", "page_url"), "fetch_id").groupBy("lemma")
            .agg(approx_distinct("page_url", lg_config_k).alias("songs")))


def approx_yearly_vocabulary(song_tokens: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct lemmas and exact token rows per chart year and language."""
    keep = (F.col("year").isNotNull() & F.col("lang").isNotNull() & F.col("lemma").isNotNull()
            & (F.col("pos_tag") != "punct"))
    return (song_tokens.filter(keep).groupBy("year", "lang").agg(
        approx_distinct("lemma", lg_config_k).alias("lemmas"),
        F.count(F.lit(1)).alias("tokens")))


def approx_yearly_vocabulary_from(tokens: DataFrame, songs: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """:func:`approx_yearly_vocabulary` of the fetch-linked tokens, with tokens
    counted per fetch and lemma before they meet the songs."""
    keep = F.col("lemma").isNotNull() & (F.col("pos_tag") != "punct")
    per_fetch = tokens.filter(keep).groupBy("fetch_id", "lemma").agg(F.count(F.lit(1)).alias("n"))
    s = (songs.filter(F.col("doc_id").isNotNull() & F.col("year").isNotNull() & F.col("lang").isNotNull())
         .select(F.col("doc_id").alias("fetch_id"), "year", "lang"))
    return (per_fetch.join(s, "fetch_id").groupBy("year", "lang").agg(
        approx_distinct("lemma", lg_config_k).alias("lemmas"), F.sum("n").alias("tokens")))


# -- lexicon ----------------------------------------------------------------------

def reduce_lexicon(lexicon: DataFrame) -> DataFrame:
    """One reading per form: the smallest ``(lemma, pos_tag)`` in binary order."""
    return (lexicon.groupBy("form").agg(F.min(F.struct("lemma", "pos_tag")).alias("r"))
            .select("form", F.col("r.lemma").alias("lemma"), F.col("r.pos_tag").alias("pos_tag")))


def lexicon_ambiguity(lexicon: DataFrame) -> DataFrame:
    """Forms with two or more readings and the reading the lemmatiser picks."""
    return (lexicon.groupBy("form").agg(
        F.count_distinct(F.struct("lemma", "pos_tag")).alias("readings"),
        F.min(F.struct("lemma", "pos_tag")).alias("r"))
        .filter(F.col("readings") >= 2)
        .select("form", "readings", F.col("r.lemma").alias("chosen_lemma"),
                F.col("r.pos_tag").alias("chosen_pos")))


def lexicon_coverage(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per part of speech of the token table: tokens, lexicon-covered tokens and
    tokens whose analyser reading is one of the lexicon's readings.

    Tokens are first counted per distinct (lower-cased word, lemma, tag), so
    the lexicon joins see one row per reading instead of one per token.
    """
    forms = lexicon.select(F.col("form").alias("_f")).distinct().withColumn("_cov", F.lit(1))
    readings = (lexicon.select(F.col("form").alias("_rf"), F.col("lemma").alias("_rl"),
                               F.col("pos_tag").alias("_rp")).distinct()
                .withColumn("_agree", F.lit(1)))
    t = (tokens.groupBy(F.lower("word").alias("lw"), "lemma", "pos_tag")
         .agg(F.count(F.lit(1)).alias("n")))
    j = (t.join(forms, t["lw"] == forms["_f"], "left")
         .join(readings, (F.col("lw") == F.col("_rf")) & (F.col("lemma") == F.col("_rl"))
               & (F.col("pos_tag") == F.col("_rp")), "left"))
    return j.groupBy("pos_tag").agg(
        F.sum("n").alias("tokens"),
        F.sum(F.when(F.col("_cov").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("covered"),
        F.sum(F.when(F.col("_agree").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("agree"))


def unknown_words(tokens: DataFrame, lexicon: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent lower-cased words with a letter that the lexicon lacks.

    Tokens are counted per word and fetch before the anti-join with the lexicon.
    """
    forms = lexicon.select(F.col("form").alias("word")).distinct()
    per_fetch = (tokens.select(F.lower("word").alias("word"), "fetch_id")
                 .filter(ft.has_letter("word"))
                 .groupBy("word", "fetch_id").agg(F.count(F.lit(1)).alias("n")))
    counts = (per_fetch.join(forms, "word", "left_anti").groupBy("word")
              .agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("fetches")))
    return top_k(counts, [F.desc("tokens"), F.asc("word")], k)


def analysis_disagreement(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Word forms whose analyser reading differs from the lexicon's chosen reading.

    Per lower-cased form known to the lexicon: analysed tokens, tokens whose
    (lemma, pos_tag) differ from the smallest lexicon reading, and the
    analyser's most frequent differing reading.
    """
    lex = reduce_lexicon(lexicon).select(F.col("form").alias("form"), F.col("lemma").alias("lex_lemma"),
                                         F.col("pos_tag").alias("lex_pos"))
    t = tokens.groupBy(F.lower("word").alias("form"), "lemma", "pos_tag").agg(F.count(F.lit(1)).alias("n"))
    j = t.join(lex, "form")
    differs = ~(F.col("lemma").eqNullSafe(F.col("lex_lemma")) & F.col("pos_tag").eqNullSafe(F.col("lex_pos")))
    per_reading = j.withColumn("_d", differs)
    per_form = per_reading.groupBy("form", "lex_lemma", "lex_pos").agg(
        F.sum("n").alias("tokens"),
        F.sum(F.when(F.col("_d"), F.col("n")).otherwise(F.lit(0))).alias("differing"),
        F.min(F.when(F.col("_d"), F.struct((-F.col("n")).alias("neg"), "lemma", "pos_tag"))).alias("top"))
    return per_form.filter(F.col("differing") > 0).select(
        "form", "lex_lemma", "lex_pos", "tokens", "differing",
        F.col("top.lemma").alias("analyser_lemma"), F.col("top.pos_tag").alias("analyser_pos"))


# -- stand-in analyser -----------------------------------------------------------

def tokenize_texts(texts: DataFrame) -> DataFrame:
    """Word and punctuation tokens of each text, numbered from 0 per text block."""
    return texts.select("fetch_id", "node_pos",
                        F.posexplode(ft.tokens("text")).alias("token_pos", "word"))


def lemmatize_tokens(token_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lemma and part of speech of each token from the lexicon, one row per token.

    Unknown words are their own lower-cased lemma, tagged ``punct`` without a
    letter or digit and ``other`` otherwise.
    """
    lex = reduce_lexicon(lexicon).select(F.col("form").alias("_form"),
                                         F.col("lemma").alias("_lemma"),
                                         F.col("pos_tag").alias("_pos"))
    j = token_rows.join(lex, F.lower(token_rows["word"]) == lex["_form"], "left")
    unknown_pos = F.when(ft.has_letter_or_digit("word"), F.lit("other")).otherwise(F.lit("punct"))
    return j.select(*[c for c in token_rows.columns],
                    F.coalesce("_lemma", F.lower("word")).alias("lemma"),
                    F.coalesce("_pos", unknown_pos).alias("pos_tag"))


def texts_without_tokens(texts: DataFrame, lyric_pages: DataFrame, current: DataFrame,
                         tokens: DataFrame) -> DataFrame:
    """Analysis gaps: current texts without tokens, tokens of superseded fetches
    and tokens of fetches that no lyrics page row knows.

    ``current`` holds the ``fetch_id`` of the current fetch of every page.
    """
    counts = tokens.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("tokens"))
    no_tokens = (texts.select("fetch_id").distinct().join(counts, "fetch_id", "left_anti")
                 .select("fetch_id", F.lit("no_tokens").alias("issue"), F.lit(0).cast("long").alias("tokens")))
    known = lyric_pages.select("fetch_id").withColumn("_known", F.lit(1))
    cur = current.select("fetch_id").withColumn("_cur", F.lit(1))
    issue = (F.when(F.col("_known").isNull(), F.lit("orphan_tokens"))
             .when(F.col("_cur").isNull(), F.lit("stale_tokens")))
    token_issues = (counts.join(known, "fetch_id", "left").join(cur, "fetch_id", "left")
                    .select("fetch_id", issue.alias("issue"), "tokens")
                    .filter(F.col("issue").isNotNull()))
    return no_tokens.unionByName(token_issues)


def text_prefix_drift(tokens: DataFrame, lyric_pages: DataFrame, texts: DataFrame,
                      n: int = 10) -> DataFrame:
    """Whether each analysed text prefix still starts the current text of its page.

    The analyser stored the first ``n`` characters of the text it analysed.  A
    page refetched since then may carry other lyrics, and its tokens then
    describe an outdated text.  One row per analysed ``(fetch_id, text_prefix)``
    with its token count, the page, the current fetch and the first ``n``
    characters of the current text's first block, and a status: ``match``,
    ``drifted``, ``no_current_text`` (the page has no current text) or
    ``unknown_fetch`` (no lyrics page row has the fetch).

    Tokens are counted per key inside each task before any shuffle; the joins
    then move one narrow row per analysed fetch.
    """
    analysed = tokens.groupBy("fetch_id", "text_prefix").agg(F.count(F.lit(1)).alias("tokens"))
    pages = lyric_pages.select("fetch_id", "page_url")
    current = (texts.filter(F.col("node_pos") == 0)
               .select("page_url", F.col("fetch_id").alias("current_fetch_id"),
                       F.substring("text", 1, n).alias("current_prefix")))
    status = (F.when(F.col("page_url").isNull(), F.lit("unknown_fetch"))
              .when(F.col("current_fetch_id").isNull(), F.lit("no_current_text"))
              .when(F.col("text_prefix") == F.col("current_prefix"), F.lit("match"))
              .otherwise(F.lit("drifted")))
    return (analysed.join(pages, "fetch_id", "left").join(current, "page_url", "left")
            .select("fetch_id", "page_url", "text_prefix", "tokens", "current_fetch_id",
                    (F.col("fetch_id") == F.col("current_fetch_id")).alias("analysed_current"),
                    "current_prefix", status.alias("status")))


def analysis_coverage(songs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per chart year: entries, entries with a lyrics text, entries whose text
    fetch has analyser tokens, and the analysed share of entries with a text.

    An entry is a ``(station_id, year, rank)`` chart position.  Tokens are
    reduced to one row per fetch inside each task before they meet the songs,
    so a fetch with very many tokens costs one row per task.
    """
    analysed = (tokens.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_n"))
                .select(F.col("fetch_id").alias("doc_id"), F.lit(True).alias("_analysed")))
    per_entry = (songs.select("station_id", "year", "rank", "doc_id")
                 .join(analysed, "doc_id", "left")
                 .groupBy("station_id", "year", "rank")
                 .agg(F.max(F.col("doc_id").isNotNull()).alias("has_text"),
                      F.max(F.coalesce("_analysed", F.lit(False))).alias("analysed")))
    out = per_entry.groupBy("year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.col("has_text").cast("long")).alias("with_text"),
        F.sum(F.col("analysed").cast("long")).alias("analysed"))
    return out.withColumn("analysed_share",
                          F.when(F.col("with_text") > 0, F.col("analysed") / F.col("with_text")))


# -- DuckDB statements of the same results over the input tables, used as test oracles --

# Trimming of Unicode white space, for RE2.
_SQL_TRIM = r"'^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$'"

DEDUPLICATED_TOKENS_SQL = """
SELECT fetch_id, token_pos, text_prefix, word, lemma, pos_tag, copies FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY fetch_id, token_pos) AS copies
  FROM lyric_tokens
  WINDOW w AS (PARTITION BY fetch_id, token_pos
               ORDER BY word NULLS LAST, lemma NULLS LAST, pos_tag NULLS LAST, text_prefix NULLS LAST))
WHERE rn = 1
"""

TOP_LEMMAS_BY_PAGES_SQL = r"""
WITH t AS (
  SELECT lower(k.lemma) AS lemma, p.page_url
  FROM lyric_tokens k JOIN lyric_pages p ON k.fetch_id = p.fetch_id
  WHERE k.lemma IS NOT NULL AND k.pos_tag <> 'punct'
    AND regexp_matches(k.lemma, '\p{L}') AND NOT regexp_matches(k.lemma, '[0-9]')),
c AS (SELECT lemma, count(DISTINCT page_url) AS n FROM t GROUP BY lemma)
SELECT CAST(row_number() OVER (ORDER BY n DESC, lemma) AS INTEGER) AS pos, lemma, n
FROM c ORDER BY n DESC, lemma LIMIT 100
"""

AMBIGUOUS_FORMS_SQL = """
WITH r AS (SELECT DISTINCT form, lemma, pos_tag FROM lexicon),
x AS (
  SELECT form, lemma, pos_tag,
         row_number() OVER (PARTITION BY form ORDER BY lemma, pos_tag) AS rn,
         count(*) OVER (PARTITION BY form) AS readings
  FROM r)
SELECT form, readings, lemma AS chosen_lemma, pos_tag AS chosen_pos
FROM x WHERE rn = 1 AND readings >= 2
"""

LEXICON_COVERAGE_SQL = """
WITH f AS (SELECT DISTINCT form FROM lexicon),
r AS (SELECT DISTINCT form, lemma, pos_tag FROM lexicon)
SELECT t.pos_tag, count(*) AS tokens, count(f.form) AS covered, count(r.form) AS agree
FROM lyric_tokens t
LEFT JOIN f ON lower(t.word) = f.form
LEFT JOIN r ON lower(t.word) = r.form AND t.lemma = r.lemma AND t.pos_tag = r.pos_tag
GROUP BY t.pos_tag
"""

UNKNOWN_WORDS_SQL = r"""
WITH t AS (
  SELECT lower(word) AS word, fetch_id FROM lyric_tokens
  WHERE regexp_matches(lower(word), '\p{L}')),
c AS (
  SELECT word, count(*) AS tokens, count(DISTINCT fetch_id) AS fetches
  FROM t WHERE word NOT IN (SELECT form FROM lexicon) GROUP BY word)
SELECT word, tokens, fetches FROM c ORDER BY tokens DESC, word LIMIT 1000
"""

SHARED_PREFIX_KEYS_SQL = r"""
WITH k AS (
  SELECT nullif(regexp_replace(lower(regexp_extract(substr(text_prefix, 1, 10), '[A-Za-z].*', 0)),
                               """ + _SQL_TRIM + r""", '', 'g'), '') AS prefix_key,
         fetch_id
  FROM lyric_tokens)
SELECT k.prefix_key, count(DISTINCT p.page_url) AS pages, count(DISTINCT k.fetch_id) AS fetches,
       count(*) AS tokens
FROM k LEFT JOIN lyric_pages p ON k.fetch_id = p.fetch_id
WHERE k.prefix_key IS NOT NULL
GROUP BY k.prefix_key
HAVING count(DISTINCT p.page_url) >= 2
"""
