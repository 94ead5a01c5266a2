"""Tests that the batched shuffle finds every duplicate hash and avoids skew from hot keys."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from candlemill.llm.recurring import find_duplicate_records
from candlemill.llm.workspace import HashWorkspace
from candlemill.session import session_setting
from tests.compare import assert_rows


def run_recurring_records(spark, records, workspace, across=None):
    def extract_records(batches):
        return (dict(zip(batch.schema.names, batch.columns)) for batch in batches)

    owners, hashes = zip(*records)
    records_df = spark.createDataFrame(
        pa.table({"owner": owners, "hash": hashes})
    ).repartition(3)
    return find_duplicate_records(
        records_df, extract_records, "owner int, hash long", workspace, across
    )


@pytest.mark.parametrize("across", [None, "owner"])
def test_returns_all_records_with_duplicate_hashes(spark, across):
    rng = random.Random(1)
    hashes = [-(2**63), 2**63 - 1, *(rng.getrandbits(64) - 2**63 for _ in range(1_000))]
    hashes += hashes[:2] + rng.choices(hashes, k=900)
    records = [(rng.randrange(2), hash_value) for hash_value in hashes]
    occurrences_by_hash = defaultdict(set)
    for index, (owner, hash_value) in enumerate(records):
        occurrences_by_hash[hash_value].add(owner if across else index)
    with HashWorkspace(spark) as workspace:
        expected = [
            record for record in records if len(occurrences_by_hash[record[1]]) > 1
        ]
        assert_rows(run_recurring_records(spark, records, workspace, across), expected)


def test_hot_key_is_spread_across_partitions(spark):
    coalescing_disabled = session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    with coalescing_disabled, HashWorkspace(spark) as workspace:
        duplicates_df = run_recurring_records(
            spark, [(owner, 7) for owner in range(8_000)], workspace, "owner"
        )
        partition_sizes = [
            row["count"]
            for row in duplicates_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8_000
    assert max(partition_sizes) < 2_000
