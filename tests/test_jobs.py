from datetime import date
from pathlib import Path

import pytest

from oddsift.errors import JobError
from oddsift.jobs.feed import quarantine_feed
from oddsift.jobs.importing import import_claims, publish_unvalidated
from oddsift.jobs.scenarios import compare_scenarios, cross_check_f1
from oddsift.jobs.scoring import score_claims
from oddsift.plans.domains import CLAIMS, PAYMENTS
from tests.awkward_data import make_claim, make_feed_record
from tests.support import collect_rows, write_source


def test_valid_claims_are_published_despite_warnings(sources, output):
    write_source(
        sources,
        "insurance_claims",
        [make_claim(1), make_claim(2, report_dt=date(2020, 1, 1))],
    )
    result = import_claims(sources, output)
    warnings = {
        finding.check_name for finding in result.verdict.findings if finding.violations
    }
    assert warnings == {"date_order", "row_count"}
    assert output.clean.read_parquet("insurance_claims").count() == 2
    published_cols = [
        name
        for table in ("insurance_claims", "agents")
        for name in output.clean.read_parquet(table).columns
    ]
    assert not {"ssn", "acct_number", "emp_acct_number", "address_line1"} & set(
        published_cols
    )


def test_failed_scenario_does_not_stop_other_scenarios(sources, output, caplog):
    publish_unvalidated(sources, output, "insurance_claims", "agents")
    comparison_df = compare_scenarios(
        sources, output, [CLAIMS.using("rule_based"), PAYMENTS]
    )
    assert {row.scenario for row in comparison_df.collect()} == {CLAIMS.name}
    assert "source table payments is missing" in caplog.text
    assert cross_check_f1(comparison_df, output) is None

    score_claims(output, ["rule_based"])
    assert (
        not cross_check_f1(comparison_df.withColumn("f1", comparison_df.f1 / 2), output)
        .first()
        .f1_match
    )
    assert "in the detect stage but" in caplog.text
    with pytest.raises(JobError, match="every scenario failed"):
        compare_scenarios(sources, output, [PAYMENTS])


def test_quarantine_preserves_raw_values(sources, output):
    records = [
        make_feed_record(1, make_claim(1)),
        make_feed_record(2, make_claim(2), claim_amount="1,204.55", agent_id=""),
    ]
    result = quarantine_feed(write_source(sources, "claim_feed", records), output)
    assert collect_rows(result.accepted) == [{**make_claim(1), "feed_id": 1}]
    reasons = "foreign_key:agent_id;required:agent_id;required:claim_amount"
    assert collect_rows(result.rejected) == [{**records[1], "reasons": reasons}]
