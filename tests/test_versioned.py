from pathlib import Path

from pyspark.sql.functions import isnull

from oddsift.sources import files
from oddsift.sources.tables import TableFolder
from oddsift.sources.versioned import VersionedTable
from tests.support import table


def get_input_folders(df, root):
    return sorted(
        {str(Path(file.partition(f"{root}/")[2]).parent) for file in df.inputFiles()}
    )


def test_reads_and_compactions_touch_only_relevant_partitions(spark, tmp_path):
    versioned_table = VersionedTable(
        TableFolder(spark, str(tmp_path), "test"),
        "id int, value string",
        ["id"],
        "id DIV 10",
    )
    versioned_table.write_snapshot(
        table(
            spark,
            [(key, "old") for key in (1, 2, 11, 21, 31, None)],
            versioned_table.columns,
        ),
        0,
    )
    versioned_table.write_changes(
        table(spark, [(1, "new"), (21, None), (41, "new")], versioned_table.columns),
        1,
        isnull("value"),
    )
    assert get_input_folders(versioned_table.read(partitions="1".__eq__), tmp_path) == [
        "snapshot_0/_part=1"
    ]
    assert sorted(versioned_table.read(partitions="0".__eq__).collect()) == [
        (1, "new"),
        (2, "old"),
    ]

    rows_before_compaction = set(versioned_table.read().collect())
    versioned_table.compact()
    assert (
        set(versioned_table.read().collect()) == rows_before_compaction
        and len(rows_before_compaction) == 6
    )
    assert get_input_folders(versioned_table.read(), tmp_path) == [
        *(f"snapshot_0/_part={partition}" for partition in (1, 3, "none")),
        *(f"snapshot_1/_part={partition}" for partition in (0, 4)),
    ]


def test_version_with_truncated_partition_index_is_ignored(spark, tmp_path):
    versioned_table = VersionedTable(
        TableFolder(spark, str(tmp_path), "test"), "id long"
    )
    versioned_table.write_changes(spark.range(2), 1)
    versioned_table.write_changes(spark.range(2, 4), 5)
    files.write_text(
        spark, str(tmp_path / "changes_5" / "_partitions.json"), '{"0": ["chan'
    )
    assert (
        versioned_table.latest_version(),
        versioned_table.read(before=9).count(),
    ) == (1, 2)
