from pyspark.sql import functions as F

from cellmeter.operators import sequences
from tests.compare import values


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    def generate_ids(num_partitions: int) -> dict[int, int]:
        keys_df = spark.range(50_000, numPartitions=num_partitions).toDF("key")
        return dict(values(sequences.with_new_ids(keys_df, ["key"], after=F.lit(7))))

    single_partition_ids = generate_ids(1)
    assert (
        len(set(single_partition_ids.values())) == 50_000
        and min(single_partition_ids.values()) > 7
    )
    assert single_partition_ids == generate_ids(5)
