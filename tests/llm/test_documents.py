"""Test that text is passed to Python workers in batches of bounded size."""

import pyarrow as pa

from staylens.llm.documents import map_texts
from tests.support import collect_tuples


def test_map_texts_limits_batch_size(spark):
    texts_df = spark.range(30, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    sizes_df = map_texts(
        texts_df,
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    batch_sizes = [size for (size,) in collect_tuples(sizes_df)]
    assert sum(batch_sizes) == 30 and max(batch_sizes) < 10
