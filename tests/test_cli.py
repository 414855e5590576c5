import csv
import json
from dataclasses import asdict

import pytest

from oddsift.cli import main
from oddsift.plans.domains import PAYMENTS
from oddsift.plans.transactions import MERCHANT_RISK
from oddsift.sources.schemas import to_ddl
from oddsift.sources.tables import read_source, write_csv
from tests.awkward_data import make_claim
from tests.support import assert_same_rows, write_source
from tests.test_streams import JOBS


def run(command: list, input_dir, output) -> int:
    return main(
        [*map(str, command), "--input", str(input_dir), "--output", output.path]
    )


def test_failures_return_nonzero_exit_code(sources, output, tmp_path, caplog):
    assert run(["detect"], sources, output) == 1
    assert "run 'import' first" in caplog.text
    assert run(["import"], tmp_path / "nowhere", output) == 1
    assert "source table insurance_claims is missing" in caplog.text
    assert (
        run(
            ["run"],
            write_source(sources, "insurance_claims", [make_claim(1, age=-1)]),
            output,
        )
        == 1
    )
    assert not output.clean.has("insurance_claims")


def test_imports_claims_from_csv_directory(sources, output, tmp_path):
    for i, branch in enumerate(["north", "south/coast"]):
        record = make_claim(i)
        header = sorted(record, reverse=bool(i))
        (tmp_path / "files" / branch).mkdir(parents=True)
        with open(tmp_path / "files" / branch / "claims.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [map(str.upper, header), map(record.get, header)]
            )
    assert run(["import", "--claim-files", tmp_path / "files"], sources, output) == 0
    published_df = output.clean.read_parquet("insurance_claims").select(
        "transaction_id", "postal_code", "days_to_process"
    )
    assert sorted(published_df.collect()) == [
        ("TXN00000", "00501", 0),
        ("TXN00001", "00501", 1),
    ]


def test_load_csv_rejects_malformed_values_only_in_non_nullable_columns(
    output, tmp_path
):
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "a.csv").write_text("id,n\n1,5\n")
    (tmp_path / "parts" / "b.csv").write_text("N,ID\nmany,2\n")
    command = ["load-csv", "counts", "--columns", "id int, n int", "--never-null"]
    assert run(
        [*command, "n"], tmp_path / "parts", output
    ) == 1 and not output.loaded.has("counts")
    assert run([*command, "id"], tmp_path / "parts", output) == 0
    assert sorted(output.loaded.read_parquet("counts").collect()) == [
        (1, 5, ""),
        (2, None, "n"),
    ]


def test_custom_domain_requires_only_a_config_file(spark, output, tmp_path):
    expenses_df = spark.range(200).selectExpr(
        "id",
        "'travel' AS kind",
        "if(id = 5, 4000, 50 + id % 31) AS amount",
        "id % 4 AS nights",
    )
    expenses_df.write.parquet(str(tmp_path / "expenses"))
    config = {
        "name": "expenses",
        "id_col": "id",
        "amount_col": "amount",
        "group_col": "kind",
        "forest_features": ["amount", "nights"],
        "lof_features": ["amount", "nights"],
        "rules": [
            {
                "name": "over_limit",
                "condition": "amount > 1000",
                "weight": 1,
                "reason": "{amount:.2f} is too much",
            }
        ],
        "shortlist_size": 1,
    }
    (tmp_path / "expenses.json").write_text(json.dumps(config))
    assert (
        run(["custom", tmp_path / "expenses.json"], tmp_path / "expenses", output) == 0
    )
    scenario_output = output.scenarios.subfolder("expenses")
    (shortlist_row,) = scenario_output.read_csv("shortlist").collect()
    assert shortlist_row.id == "5" and shortlist_row.explanation.endswith(
        "; 4000.00 is too much"
    )
    assert not scenario_output.has("metrics")
    assert (
        scenario_output.read_csv("shortlist_summary").first().shortlist_avg_amount
        == "4000.0"
    )

    expenses_df.limit(1).write.parquet(str(tmp_path / "expenses"), mode="append")
    assert (
        run(["custom", tmp_path / "expenses.json"], tmp_path / "expenses", output) == 1
    )


def test_custom_config_on_raw_csv_matches_built_in_payment_scores(
    spark, awkward, output, tmp_path
):
    payments_df = read_source(spark, awkward.folder, "payments")
    amount_col = "transaction_amount"
    write_csv(payments_df.write, tmp_path / "raw")
    features = [
        {
            "name": "days_since_start",
            "kind": "days_since_start",
            "time": "txn_datetime",
        },
        {"name": "transaction_hour", "kind": "hour", "time": "txn_datetime"},
        {
            "name": "merchant_risk_score",
            "kind": "ordinal",
            "column": "merchant_category",
            "levels": MERCHANT_RISK,
        },
        {
            "name": "amount_to_account_avg_ratio",
            "kind": "ratio_to_mean",
            "amount": amount_col,
            "entity": "account_id",
        },
        {
            "name": "txn_count_last_1h",
            "kind": "velocity",
            "entity": "account_id",
            "time": "txn_datetime",
            "hours": 1,
        },
    ]
    config = {
        **asdict(PAYMENTS),
        "csv_columns": to_ddl(payments_df.schema),
        "distinct": True,
        "features": features,
    }
    (tmp_path / "payments.json").write_text(json.dumps(config))
    assert run(["custom", tmp_path / "payments.json"], tmp_path / "raw", output) == 0
    expected = awkward.result("scenario_payments")
    scenario_output = output.scenarios.subfolder(PAYMENTS.name)
    assert_same_rows(
        scenario_output.read_parquet("scores").select(expected.column_names),
        expected.to_pylist(),
    )


@pytest.mark.parametrize(
    "job, query",
    [
        ("rule_rates", "stream_rule_rates"),
        ("alerts", "stream_payment_alerts"),
        ("claim_totals", "stream_claim_totals"),
    ],
)
def test_stream_processes_all_available_input_files(
    spark, awkward, output, tmp_path, job, query
):
    stream_job = JOBS[query](spark, output.streams.table_path(job), awkward.folder)
    inbox = write_source(
        tmp_path / "inbox",
        stream_job.source,
        awkward.select(f"FROM {stream_job.source}"),
    )
    assert (
        run(
            ["stream", job, "--inbox", inbox, "--since", "2024-03-01"],
            awkward.folder,
            output,
        )
        == 0
    )
    assert_same_rows(stream_job.result(), awkward.stated(query))


def test_runs_single_domain_with_selected_detectors(awkward, output):
    assert (
        run(
            ["domain", "aml_transfers", "--detectors", "rule_based"],
            awkward.folder,
            output,
        )
        == 0
    )
    top_row = output.scenarios.subfolder("aml_transfers").read_csv("shortlist").first()
    assert (
        top_row.ensemble_score == "1.0"
        and "is on the watch list" in top_row.explanation
    )
