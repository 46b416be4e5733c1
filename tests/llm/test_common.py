from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rollbook.llm.common import hash_bitmap, in_bitmap


def test_bitmap_is_gathered_at_once(spark):
    hashes = spark.range(2000).select(F.xxhash64("id").alias("hash"))
    values = np.array([row.hash for row in hashes.collect()])
    context = spark.sparkContext
    context.setJobGroup("bitmap", "gather a bitmap")
    try:
        bitmap = hash_bitmap(hashes)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert in_bitmap(bitmap, values).all()
    assert np.unpackbits(bitmap).sum() == len(np.unique(values % (1 << 25)))
    # One job a shuffle and one for the result, not one for each part of the bitmap.
    assert 1 <= len(context.statusTracker().getJobIdsForGroup("bitmap")) <= 3
