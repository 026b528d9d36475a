import glob
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from hitlex.llm.common import written
from hitlex.session import saved
from hitlex.sources.files import read_stored, write_table


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file for folder in folders for file in glob.glob(f"{folder}/*/shuffle_*")}


def replaced(df):
    return read_stored(df.sparkSession, write_table(df, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"))


@pytest.mark.parametrize("store", [saved, written, replaced])
def test_stored_tables_leave_no_shuffle_files(spark, store):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).agg(F.count("*").alias("n"))
    table = store(counts)
    for _ in range(50):  # files are removed in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.agg(F.sum("n")).first()[0] == 1000
    assert counts.count() == 7  # the table's source can still be used
