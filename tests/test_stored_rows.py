"""What later steps read from stored tables, and when such tables are broadcast."""

import pytest
from pyspark.sql import functions as F

from reelmetrics.plans import queries
from reelmetrics.session import ensure_utc, stored


def test_the_scorecard_reads_stored_rows_instead_of_cleaning_again(spark, data_root):
    files = queries.content_scorecard(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not [f for f in files if "_raw.parquet" in f]


def test_a_small_file_of_many_rows_is_not_broadcast(spark):
    ensure_utc(spark)
    ids = spark.range(1_000_000).select(F.concat(F.lit("user-number-"), F.col("id").cast("string")).alias("user_id"))
    users, viewers = stored(ids), stored(ids)
    plan = users.join(viewers, "user_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
