"""The upsert merge of redelivered files ends equal to the batch load."""

import os

from pyspark.sql import functions as F

from matchlab import jobs
from matchlab.sources import deliveries, loader
from matchlab.sources.tables import read_table


def test_merge_equals_batch_load(spark, data_root):
    d = os.path.join(data_root, "odd")
    merged = jobs.merge_redelivered_files(spark, d)
    mr, sf = read_table(spark, d, "match_rows"), read_table(spark, d, "season_files")
    latest = deliveries.latest_deliveries(sf).select(F.col("file_name").alias("SeasonFile"), "delivered_at")
    want = loader.load_season_files(mr, sf).select("match_id", "SeasonFile", "Result").join(latest, "SeasonFile")
    cols = ["match_id", "SeasonFile", "Result", "delivered_at"]
    assert merged.count() == want.count()
    assert merged.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(merged.select(*cols)).count() == 0
