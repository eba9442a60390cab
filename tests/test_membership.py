"""Tests for the Bloom filter used for key membership checks."""

from pyspark.sql.functions import col

from lapledger.operators import membership
from lapledger.operators.membership import BloomFilter


def test_undersized_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(membership, "FILTER_WORDS", 128)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id")
    key = col("id")
    bloom_filter = BloomFilter(df.filter("id IS NULL OR id % 10 = 0"), key)

    possible_ids, absent_ids = (
        [row.id for row in filter_fn(df, key).collect()]
        for filter_fn in (bloom_filter.possible, bloom_filter.absent)
    )

    assert {None, *range(10, 10_000, 10)} < set(possible_ids) and len(
        possible_ids
    ) < 2000
    assert (
        len(possible_ids) + len(absent_ids)
        == len({*possible_ids, *absent_ids})
        == 10_000
    )
