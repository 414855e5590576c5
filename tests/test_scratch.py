from oddsift.session import repartition_small_table
from oddsift.sources.scratch import materialize
from tests.support import get_physical_plan


def test_compact_materialization_preserves_rows_and_reduces_file_size(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id", "concat('category ', xxhash64(id) % 8) AS category"
    )
    sizes = []
    for compact in (False, True):
        output_dir = tmp_path / str(compact)
        assert materialize(df, str(output_dir), compact).collect() == df.collect()
        sizes.append(
            sum(part_file.stat().st_size for part_file in output_dir.glob("*.parquet"))
        )
    assert sizes[1] < sizes[0] / 2


def test_repartition_small_table_shuffles_only_tables_with_few_files(spark):
    single_file_df, multi_file_df = (
        materialize(spark.range(0, 100, 1, num_partitions))
        for num_partitions in (1, spark.sparkContext.defaultParallelism)
    )
    assert "Exchange" in get_physical_plan(repartition_small_table(single_file_df, 100))
    assert "Exchange" not in get_physical_plan(
        repartition_small_table(multi_file_df, 100)
    )
