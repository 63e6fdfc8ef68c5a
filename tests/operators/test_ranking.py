import pytest
from pyspark.sql import functions as F

from cellmeter.operators.ranking import with_top_fraction_flag
from tests.compare import values


@pytest.mark.parametrize(
    ("share", "count"), [(0, 0), (0.0001, 1), (0.07, 70), (0.6, 600), (1, 1000)]
)
def test_top_fraction_is_exact_across_ties_and_partitions(
    spark, configure, share, count
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    flagged_df = with_top_fraction_flag(
        spark.range(1000), [F.desc(F.col("id") % 3), "id"], share, "leads"
    )
    expected = sorted(range(1000), key=lambda row_id: -(row_id % 3))[:count]
    assert [row_id for row_id, is_top in values(flagged_df) if is_top] == sorted(
        expected
    )
