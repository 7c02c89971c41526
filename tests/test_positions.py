"""Global positions do not depend on how the rows are partitioned."""

import random

import pytest
from pyspark.sql import functions as F

from tidings.operators.ranking import with_position


@pytest.mark.parametrize("parts", ["1", "3", "17"])
def test_positions_match_a_sort(spark, parts):
    rnd = random.Random(int(parts))
    rows = [(rnd.randint(0, 50), i, rnd.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "t long, id long, s string").repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        out = with_position(df, [F.col("t").desc(), F.col("id").desc(), F.col("s").asc_nulls_last()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = [(r.t, r.id, r.s) for r in sorted(out, key=lambda r: r.pos)]
    want = sorted(rows, key=lambda r: (-r[0], -r[1]))
    assert [r.pos for r in sorted(out, key=lambda r: r.pos)] == list(range(1, 3001))
    assert got == want
