"""Document fingerprints by I-Match with randomised lexicons.

The lexicon holds the terms within a band of inverse document frequency: neither the words
of nearly every text nor the rare ones, which are often typing errors.  The band bounds its
size, as the documents' average length over the smallest share of documents of a term.
Every component of a fingerprint belongs to one random subset of the lexicon, the same for all
documents, and is the hash of all the document's sorted distinct terms in that subset.  The
subsets hold a 128th, a 512th or a 2048th of the lexicon: small ones tell how much of a long text
is the same, large ones serve short texts.  A document without a term of a subset has no such
component.  The share of equal components, among those that either text has, tells how alike
two texts are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlex.llm.common import saved, table

# The lexicon is dealt at random into 2^7, 2^9 and 2^11 parts; sixteen parts of each deal are subsets.
DEALS = (7, 9, 11)
PARTS = 16


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def learn_lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.1) -> list[int]:
    """Hashes of the terms found in at least ``rarest`` and at most ``commonest`` of all documents.

    Of a few documents, a term needs two.  An empty table has an empty lexicon.
    """
    total = docs.count()
    found = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = found.where((F.col("count") >= max(2, rarest * total)) & (F.col("count") <= max(2, commonest * total)))
    return sorted(r["term"] for r in band.select("term").collect())


def with_fingerprint(docs: DataFrame, text: str, name: str, lexicon: list[int]) -> DataFrame:
    """``docs`` with the array ``name``: one hash of column ``text`` for each subset, null without a term in it.

    A text without a term in any subset is hashed as a whole.
    """
    terms, whole = f"{name}_terms", F.shiftright(F.xxhash64(F.lower(F.col(text))), 32).cast("int")
    inside = F.expr(f"filter({terms}, t -> t IN ({', '.join(map(str, lexicon)) or 'NULL'}))")

    def deal(first_bit: int, bits: int) -> Column:
        """Hashes of the terms in each used part; a term's part is given by ``bits`` bits of its hash."""
        part = lambda t: F.shiftright(t, first_bit).bitwiseAND(F.lit((1 << bits) - 1))
        used = F.sort_array(F.filter(terms, lambda t: part(t) < PARTS))
        return F.transform(F.array(used), lambda u: F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda k: F.transform(
            F.array(F.filter(u, lambda t: part(t) == k)),
            lambda c: F.when(F.size(c) > 0, F.shiftright(F.xxhash64(c), 32).cast("int")))[0]))[0]

    found = docs.withColumn(terms, _terms(F.col(text))).withColumn(terms, inside)
    parts = F.concat(*(deal(sum(DEALS[:k]), bits) for k, bits in enumerate(DEALS)))
    return found.withColumn(name, F.transform(F.array(parts), lambda p: F.when(
        F.exists(p, lambda x: x.isNotNull()), p).otherwise(F.array_repeat(whole, len(DEALS) * PARTS)))[0]).drop(terms)


def likeness(a: str, b: str) -> Column:
    """Share of equal components of two fingerprints among those that either has."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda x: x.isNotNull()))
    return equal / either


def as_text(name: str) -> Column:
    """A fingerprint as hexadecimal digits, eight for each component; zeros stand for a missing one."""
    return F.array_join(F.transform(name, lambda x: F.right(
        F.lpad(F.lower(F.hex(F.coalesce(x, F.lit(0)))), 16, "0"), F.lit(8))), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next`` of the ``columns`` of the row with the next ``doc_id``, after the last the first.

    Equal ids are ordered by their text.  Rows are sorted within ranges of ids; a copy of the
    first row of each range also closes the range before it.
    """
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    cuts = docs.agg(F.percentile_approx(place, [k / parts for k in range(1, parts)], 10_000)).first()[0] or [0.0]
    cutter = Bucketizer(splits=[-float("inf"), *sorted(set(cuts)), float("inf")], inputCol="place", outputCol="part")
    ranged = cutter.transform(docs.withColumn("place", place)).withColumns(
        {"closes": F.lit(False), "tie": F.xxhash64("text")})
    first = saved(ranged.groupBy("part").agg(F.min(F.struct("doc_id", "tie")).alias("first")))
    filled = sorted(r["part"] for r in first.select("part").collect())
    before = docs.sparkSession.createDataFrame(
        list(zip(filled, filled[-1:] + filled[:-1], strict=True)), "part double, before double")
    copies = (ranged.join(F.broadcast(first.join(before, "part")), "part")
              .where(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("tie") == F.col("first.tie")))
              .dropDuplicates(["part"]).withColumns({"part": F.col("before"), "closes": F.lit(True)}))
    order = Window.partitionBy("part").orderBy("closes", "doc_id", "tie")
    closed = ranged.union(copies.select(ranged.columns)).withColumn("next", F.lead(F.struct(*columns)).over(order))
    return closed.where("not closes").select(*docs.columns, "next")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited copies of them, and how alike they are.

    The copy's second half, rounded down, is replaced by as many characters from the start of
    the next document.  Null texts count as empty; rows without an id come first in the order
    of ids; other columns of ``docs(doc_id, text)`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lexicon = learn_lexicon(docs)
    pairs = with_next(with_fingerprint(docs, "text", "print", lexicon), ["text", "print"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    changed = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print",
                           F.col("next.print").alias("next_print"))
    return with_fingerprint(changed, "edited", "edited_print", lexicon).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"), likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_likeness(table(spark, folder, "documents"))
