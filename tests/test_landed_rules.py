"""Corrections and report lines from the rule sheets, against versions worked out row by row."""

import os
import re

import pytest

from folio import entrypoints as q
from folio.plans.published import published
from folio.sources.tables import read_table


@pytest.fixture(scope="module")
def sheets(spark, sf001):
    return read_table(spark, sf001, "rule_sheets").collect()


def report_rules(sheets):
    lines = {r.id: r for r in sheets if r.kind == "report_lines"}
    ruled = [r for r in lines.values() if (r.formula or "").strip()]
    best = {s: min(r.report_rank for r in ruled if r.statement == s) for s in {r.statement for r in ruled}}
    for r in ruled:
        if r.report_rank == best[r.statement]:
            chain = [r]
            while chain[-1].parent_id in lines:
                chain.append(lines[chain[-1].parent_id])
            excluded = tuple(sorted({c for group in re.findall(r"\\\(([\d,]+)\)", r.formula) for c in group.split(",")}))
            for prefix in set(re.findall(r"\d+", re.sub(r"\\\([\d,]+\)", "", r.formula))):
                yield prefix, excluded, chain[-1].name, chain[min(1, len(chain) - 1)].name, r.name


def test_accounts_follow_the_preferred_reports(spark, sf001, sheets):
    want = set(report_rules(sheets))
    rules = q.report_tree_rules(spark, sf001).collect()
    assert {(r.prefix, tuple(r.exclusions), r.root, r.parent, r.leaf) for r in rules} == want and want
    for r in q.classify_accounts(spark, sf001).collect():
        matching = [w for w in want if r.code.startswith(w[0]) and not r.code.startswith(w[1] or ("-",))]
        longest = max((len(w[0]) for w in matching), default=0)
        assert (r.section, r.concept, r.detail) in [w[2:] for w in matching if len(w[0]) == longest] or not matching and r.section is None
        if r.code.startswith(("5160", "5165")):
            assert r.detail == "Depreciacion"


def test_corrections_reach_every_table_they_name(spark, sf001, sheets):
    report = q.apply_corrections(spark, sf001).collect()
    assert sorted(r.id for r in report) == sorted(r.id for r in sheets if r.kind == "corrections" and r.active)
    assert {r.table_name for r in report if r.status == "unknown_table"} == {"sellers"}
    applied = [r for r in report if r.status == "applied"]
    assert {r.table_name for r in applied} == {"partners", "products", "ledger_accounts"}
    for name in {r.table_name for r in applied}:
        before, after = ({r.id: r.asDict() for r in t.collect()} for t in (read_table(spark, sf001, name), published(spark, f"{name}_corrected")))
        changed = {(i, field) for i, row in after.items() for field in row if row[field] != before[i][field]}
        assert before.keys() == after.keys() and changed <= {(r.key_value, r.field) for r in applied if r.table_name == name}
        for r in applied:
            if r.table_name == name and isinstance(after[r.key_value][r.field], str):
                assert after[r.key_value][r.field] == r.value
