"""The context analyser: held-out agreement with the analyser's own output."""
from pyspark.sql import functions as F

from hitlex import jobs
from hitlex.sources.tables import read_table


def _agreement(df):
    r = df.agg((F.sum("agree") / F.sum("tokens")).alias("a"), F.sum("tokens").alias("n")).first()
    return r.a, r.n


def test_every_token_gets_a_reading(spark, sf001):
    out = jobs.morphological_analysis(spark, sf001)
    assert out.filter("lemma IS NULL OR pos_tag IS NULL").isEmpty()
