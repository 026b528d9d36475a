"""Stages of the corpus pipeline keep the columns of the documents, whatever their names."""

from hitlex.llm.ngram_join import one_of_each_group
from hitlex.llm.quality import good_documents


def test_columns_with_clashing_names_stay(spark, scratch):
    # Invented documents: good and bad ones by their labels, one exact copy, one repeated row.
    good = "This is a plain sentence about the weather, and it goes on for a while. "
    rows = [(i, good * 3 + f"Number {i} ends here." if i % 2 else "zz 11 ## " * (i + 1), "l", "a") for i in range(40)]
    rows += [(41, rows[1][1], "l", "a"), (3, rows[3][1], "l", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, again string")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(scratch + "/labels.parquet")
    kept = good_documents(spark, docs, scratch)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(42) if i % 2}
    one = one_of_each_group(spark, docs.where("doc_id in (1, 3, 41)"), scratch)
    assert one.columns == docs.columns and one.count() == len({r.doc_id for r in one.collect()})
