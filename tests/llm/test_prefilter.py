from pyspark.sql import functions as F

from lagcast.llm.prefilter import BITS, only_listed


def test_a_listed_key_at_the_first_place_is_kept(spark):
    first = 25317696
    rows = spark.range(first - 500, first + 500)
    assert rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << BITS)) == 0).first().id == first
    listed = spark.createDataFrame([(first,), (first + 7,)], "id long")
    assert {r.id for r in only_listed(rows, listed, "id").collect()} == {first, first + 7}
