"""Risk propagation over the bipartite fund-counterparty graph, weighted by traded amount."""

from __future__ import annotations

import math
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from oddsift.operators.joins import LookupTable, union_with_tag
from oddsift.operators.rules import with_rules
from oddsift.plans.domains import FUNDS
from oddsift.plans.transactions import deduplicate_records, with_settlement_days
from oddsift.sources.scratch import materialize

# The fraction of a party's risk that comes from its trading partners.
DAMPING = 0.5
TOLERANCE = 1e-10

_SIDES = ("fund", "counterparty")
# Optimal successive over-relaxation (SOR) factor for a bipartite system (Young, 1950). Halves the iteration count.
_RELAXATION = 2 / (1 + math.sqrt(1 - DAMPING**2))


def network_risk(settlements: DataFrame) -> DataFrame:
    """Compute each party's ``own_risk`` (the rule-flagged share of its traded amount) and ``network_risk``.

    Network risk blends a party's own risk with the amount-weighted mean network risk of its partners. It is solved
    for all parties by updating funds and counterparties alternately until convergence. Each iteration is a lookup
    join and a partial aggregation over the trading pairs, so a high-degree party does not become a hot key.
    """
    records = with_rules(with_settlement_days(settlements), FUNDS.rules).selectExpr(
        "settlement_id",
        "fund_id AS fund",
        "counterparty_id AS counterparty",
        "settlement_amount AS x",
        "rule_flag",
    )
    trades = deduplicate_records(records, "x").dropna().filter("x > 0")
    pair_aggs = (expr("sum(x) AS amount"), expr("sum(if(rule_flag, x, 0)) AS flagged"))
    pairs = materialize(trades.groupBy(*_SIDES).agg(*pair_aggs))
    party_aggs = (
        expr("count(*) AS partner_count"),
        expr("sum(amount) AS total_amount"),
        expr("least(sum(flagged) / sum(amount), 1) AS own_risk"),
    )
    parties = {
        side: materialize(pairs.groupBy(side).agg(*party_aggs)) for side in _SIDES
    }
    risks = {
        side: LookupTable.store(parties[side].selectExpr(side, "own_risk AS risk"))
        for side in _SIDES
    }

    residuals = dict.fromkeys(_SIDES, math.inf)
    for side, other in cycle([_SIDES, _SIDES[::-1]]):
        if max(residuals.values()) <= TOLERANCE:
            break
        target_risk = f"({1 - DAMPING}d * sum(flagged) + {DAMPING}d * sum(amount * risk)) / sum(amount)"
        updated = (
            risks[other]
            .attach(pairs, [other])
            .groupBy(side)
            .agg(expr(f"least({target_risk}, 1) AS due"))
        )
        updated = updated.join(risks[side].table, side).selectExpr(
            side,
            f"risk + {_RELAXATION}d * (due - risk) AS risk",
            "abs(due - risk) AS gap",
        )
        risks[side] = LookupTable.store(updated, gap=F.max("gap"))
        residuals[side] = risks[side].measured["gap"] or 0

    def get_party_risks(side: str) -> DataFrame:
        risk_df = risks[side].table.selectExpr(
            side, "greatest(0, least(risk, 1)) AS network_risk"
        )
        return parties[side].join(risk_df, side).withColumnRenamed(side, "party_id")

    return union_with_tag(
        "party_type", {side: get_party_risks(side) for side in _SIDES}
    )
