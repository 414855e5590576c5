import csv
import io
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, isnull, regexp_extract, spark_partition_id

from oddsift.errors import DataQualityError, JobError, MissingInputError
from oddsift.queries import sql
from oddsift.sources.csv_text import parse_csv_records, read_csv_files
from oddsift.sources.schemas import CLAIMS
from oddsift.sources.scratch import materialize, new_scratch_path, temporary_tables
from oddsift.sources.tables import TableFolder, read_source, write_csv
from oddsift.sources.versioned import VersionedTable
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, settings, table


def test_malformed_files_do_not_affect_valid_files(spark):
    # The first two files are deliberately malformed.
    csv_texts = [
        'a,b\n"never closed,1\n2,3\n',
        "a,A\n1,2\n",
        '\ufeff"B",a\r\n5" pipe,lone\rreturn\r\n',
    ]
    records = parse_csv_records(
        table(spark, enumerate(csv_texts), "file int, text string"),
        "file",
        "text",
        ["a", "b"],
    ).collect()
    assert [row for row in records if row.file == 2] == [(2, "lone\rreturn", '5" pipe')]


def test_parses_large_field_and_distributes_large_file_across_partitions(spark):
    large_field = 'say "hi",\n' * 100_000
    csv_text = (
        'a,b\n"' + large_field.replace('"', '""') + '",first\n' + "x,y\n" * 50_000
    )
    records_df = parse_csv_records(
        table(spark, [(1, csv_text)], "file int, text string"),
        "file",
        "text",
        ["a", "b"],
    )
    assert records_df.filter("b = 'first'").first().a == large_field
    partition_sizes = [
        row["count"]
        for row in records_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_001 > 4 * max(partition_sizes)


def test_reads_source_table_from_csv_file(spark, tmp_path, caplog):
    header = "AGE,Transaction_ID,postal_code,authority_contacted,customer_education_level,city,loss_dt"
    (tmp_path / "insurance_claims.csv").write_text(
        f"{header}\r\nold,TXN1,05677,None,NA,,6/1/2020\r\n", newline=""
    )
    claims_df = read_source(spark, tmp_path, "insurance_claims")
    assert claims_df.schema == CLAIMS
    non_null_values = {
        name: value
        for name, value in claims_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {
        "transaction_id": "TXN1",
        "postal_code": "05677",
        "authority_contacted": "None",
        "customer_education_level": "NA",
        "loss_dt": date(2020, 6, 1),
    }
    assert "insurance_claims.age: 1 unreadable" in caplog.text


def test_reading_csv_files_matches_parsing_their_text(spark, dataset, tmp_path):
    for file in dataset.select("FROM claim_files"):
        (tmp_path / f"{file['file_id']}.csv").write_text(file["csv_text"], newline="")
    from_text_df = parse_csv_records(
        read_source(spark, dataset.folder, "claim_files"),
        "file_id",
        "csv_text",
        CLAIMS.names,
    )
    from_files_df = read_csv_files(spark, [tmp_path], CLAIMS.names)
    from_files_df = from_files_df.withColumn(
        "file_id", regexp_extract("file_name", r"(\d+)\.csv$", 1).cast("long")
    )
    assert_same_rows(
        from_files_df.select(from_text_df.columns).replace("", None),
        from_text_df.replace("", None),
    )


def test_csv_part_files_resolve_columns_from_their_own_headers(spark, tmp_path):
    (tmp_path / "service_vendors.csv").mkdir()
    parts = [
        "vendor_name,city\nAcme,Austin\n",
        '\ufeffCITY,other,Vendor_Name\r\n\r\nDenver,x,"Bolt"\r\n',
        "",
    ]
    for part_index, csv_text in enumerate(parts):
        (tmp_path / "service_vendors.csv" / f"part {part_index}.csv").write_text(
            csv_text, newline=""
        )
    vendors_df = read_source(spark, tmp_path, "service_vendors").select(
        "vendor_name", "city"
    )
    assert sorted(vendors_df.collect()) == [("Acme", "Austin"), ("Bolt", "Denver")]


def test_large_file_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        for field in ("one, line", "two\nlines"):
            (tmp_path / "large.csv").write_text(
                "b,a\n" + "".join(f'{i},"{field}"\n' for i in range(20_000))
            )
            records_df = read_csv_files(spark, [tmp_path], ["a", "b"])
            assert sorted((int(row.b), row.a) for row in records_df.collect()) == [
                (i, field) for i in range(20_000)
            ]
            assert (records_df.rdd.getNumPartitions() > 15) == ("\n" not in field)


def test_csv_round_trip_preserves_microsecond_precision(spark, awkward, tmp_path):
    for table_name, timestamp_col in (
        ("payments", "txn_datetime"),
        ("insurance_claims", "txn_date_time"),
    ):
        source_df = read_source(spark, awkward.folder, table_name).withColumn(
            timestamp_col, expr(f"{timestamp_col} + INTERVAL 0.000123 SECOND")
        )
        write_csv(source_df.write, tmp_path / f"{table_name}.csv")
        reloaded_df = read_source(spark, tmp_path, table_name)
        assert (
            reloaded_df.count() == source_df.count()
            and reloaded_df.exceptAll(source_df).isEmpty()
        )


def test_csv_accepts_common_timestamp_formats_and_rejects_invalid_values(
    spark, tmp_path
):
    timestamps = [
        "2024-03-10T02:30:00",
        "2024-03-10 02:30",
        "3/10/2024 2:30:00.000",
        "2024-03-10T02:30:00Z",
    ]
    (tmp_path / "payments.csv").write_text("\n".join(["txn_datetime", *timestamps]))
    assert [
        row.txn_datetime for row in read_source(spark, tmp_path, "payments").collect()
    ] == [datetime(2024, 3, 10, 2, 30)] * len(timestamps)
    (tmp_path / "payments.csv").write_text("txn_datetime\n2024-03-10 25:00")
    with pytest.raises(DataQualityError, match="txn_datetime"):
        read_source(spark, tmp_path, "payments")


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="agents"):
        read_source(spark, tmp_path, "agents")


def test_published_csv_round_trips_exactly(spark, output):
    schema = "text string, id int, x double, money decimal(12,2), at timestamp_ntz, flag boolean"
    rows = [
        (text, i, 1 / (i + 3e9), Decimal("0.10"), datetime(2024, 3, 10, 2, 30), i > 2)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    source_df = table(
        spark,
        [*rows, ("lone\rreturn", *rows[0][1:]), (None, 99, None, None, None, None)],
        schema,
    )
    assert_same_rows(output.profile.write_csv("odd", source_df), source_df, tolerance=0)


def test_empty_table_keeps_header_and_overwrites_existing_table(spark, output):
    output.profile.write_csv("numbers", spark.range(5))
    output.profile.write_csv("numbers", spark.range(5).filter("id < 0"))
    reloaded_df = output.profile.read_csv("numbers")
    assert (reloaded_df.columns, reloaded_df.count()) == (["id"], 0)


def test_write_refuses_to_overwrite_non_table_files(spark, output):
    notes_path = Path(output.profile.table_path("numbers")) / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    with pytest.raises(JobError, match="notes.txt"):
        output.profile.write_csv("numbers", spark.range(5))
    assert notes_path.read_text() == "keep"


def test_rejects_path_traversal_in_table_name(spark, output):
    with pytest.raises(ValueError, match="plain table name"):
        output.scenarios.subfolder("..")


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    result_path = new_scratch_path(spark)
    with temporary_tables(spark):
        temporary_df = materialize(spark.range(3))
        result_df = materialize(temporary_df, result_path)
    checkpoint_dir = urlparse(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ).path
    for df, should_exist in ((temporary_df, False), (result_df, True)):
        paths = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert {
            (path.is_relative_to(checkpoint_dir), path.exists()) for path in paths
        } == {(True, should_exist)}


def test_versioned_table_reads_only_committed_versions(spark, tmp_path):
    versioned_table = VersionedTable(
        TableFolder(spark, str(tmp_path), "test"), "id int, value string", ["id"]
    )
    assert versioned_table.read().collect() == []
    versioned_table.write_snapshot(
        table(spark, [(1, "old"), (2, "old"), (3, "old")], versioned_table.columns), 0
    )
    versioned_table.write_changes(
        table(spark, [(1, "new"), (2, None), (4, "new")], versioned_table.columns),
        1,
        isnull("value"),
    )
    versioned_table.write_changes(
        table(spark, [(3, "half-written")], versioned_table.columns), 2
    )
    (tmp_path / "changes_2" / "_SUCCESS").unlink()
    assert sorted(versioned_table.read(before=1).collect()) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
    ]
    assert sorted(versioned_table.read().collect()) == [
        (1, "new"),
        (3, "old"),
        (4, "new"),
    ]
    versioned_table.compact()
    snapshot_df = spark.read.parquet(str(tmp_path / "snapshot_1")).drop("_part")
    assert sorted(snapshot_df.collect()) == sorted(versioned_table.read().collect())
