"""Incremental ledger loads against full ones, and tables under stable names."""

import datetime as dt
import os

import pytest

from folio.operators.ledger import LEDGER_COLUMNS, ledger_fact, ledger_lines
from folio.plans import incremental, jobs
from folio.plans.incremental import load_changes
from folio.plans.published import month_folders, published
from folio.sources.tables import read_table

CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return [read_table(spark, root, t) for t in ("moves", "move_lines", "ledger_accounts")]


def rows(df):
    return {r.line_id: r for r in df.select(*LEDGER_COLUMNS).collect()}


def test_second_load_equals_a_full_one_and_touches_only_changed_months(spark, landed):
    moves, lines, accounts = landed
    early = f"write_date < timestamp'{CUTOFF.isoformat()}'"
    load_changes(spark, moves.where(early), lines.where(early), accounts, "test_ledger", restart=True)
    old, before = rows(published(spark, "test_ledger")), month_folders(published(spark, "test_ledger_lines"))
    assert old == rows(ledger_fact(ledger_lines(lines.where(early), moves.where(early), accounts)))

    log = {r.month: r for r in load_changes(spark, moves, lines, accounts, "test_ledger").collect()}
    new, after = rows(published(spark, "test_ledger")), month_folders(published(spark, "test_ledger_lines"))
    assert new == rows(ledger_fact(ledger_lines(lines, moves, accounts)))
    month = lambda r: r.date.replace(day=1)
    for m, r in log.items():
        a, b = ({i: x for i, x in t.items() if month(x) == m} for t in (old, new))
        expected = (len(a), len(b), len(b.keys() - a), sum(a[i] != b[i] for i in a.keys() & b), len(a.keys() - b))
        assert (r.lines_before, r.lines_after, r.inserted, r.updated, r.removed) == expected
        assert r.rewritten == any(expected[2:]) and r.net_after == sum(x.net for x in b.values())
        if r.rewritten:
            assert before.get(str(m)) != after.get(str(m))
    assert set(log) == {month(r) for t in (old, new) for r in t.values()}
    kept = [m for m in before if before[m] == after.get(m)]
    assert kept or all(r.rewritten for r in log.values())

    again = load_changes(spark, moves, lines, accounts, "test_ledger").collect()
    assert not any(r.rewritten for r in again) and month_folders(published(spark, "test_ledger_lines")) == after
    assert {(r.model, r.last_write) for r in published(spark, "test_ledger_marks").collect()} == {
        (name, t.agg({"write_date": "max"}).first()[0]) for name, t in (("moves", moves), ("move_lines", lines))
    }


def test_entries_posted_and_unposted_later(spark, landed):
    moves, lines, accounts = landed
    entry = moves.where("state = 'posted'").limit(1).collect()[0]
    line = lines.limit(1).collect()[0]
    day = lambda n: dt.datetime(2025, 1, n)

    def version(state, at):
        return spark.createDataFrame([{**entry.asDict(), "id": 1, "state": state, "write_date": day(at)}], moves.schema)

    def lines_of(*ids, at=1, when=dt.date(2024, 5, 2)):
        return spark.createDataFrame([{**line.asDict(), "id": i, "move_id": 1, "date": when, "write_date": day(at)} for i in ids], lines.schema)

    def load(moves, lines, **options):
        log = load_changes(spark, moves, lines, accounts, "test_states", **options)
        return sorted(rows(published(spark, "test_states"))), {str(r.month): (r.inserted, r.updated, r.removed) for r in log.collect()}

    landed_moves, landed_lines = version("draft", 1), lines_of(1, 2)
    assert load(landed_moves, landed_lines, restart=True) == ([], {})
    landed_moves = landed_moves.union(version("posted", 2))
    assert load(landed_moves, landed_lines) == ([1, 2], {"2024-05-01": (2, 0, 0)})
    landed_lines = landed_lines.union(lines_of(2, at=3, when=dt.date(2024, 6, 1)))
    assert load(landed_moves, landed_lines) == ([1, 2], {"2024-05-01": (0, 0, 1), "2024-06-01": (1, 0, 0)})
    landed_moves = landed_moves.union(version("cancel", 4))
    assert load(landed_moves, landed_lines) == ([], {"2024-05-01": (0, 0, 1), "2024-06-01": (0, 0, 1)})
    members = published(spark, "test_states_members")
    assert {r.dimension for r in members.collect()} >= {"account", "journal", "company", "date"} and members.count() == members.distinct().count()


def test_failed_load_leaves_ledger_and_marks(spark, landed, monkeypatch):
    moves, lines, accounts = landed
    load_changes(spark, moves.where("id % 2 = 0"), lines.limit(0), accounts, "test_failed", restart=True)
    load_changes(spark, moves, lines.where("id % 2 = 0"), accounts, "test_failed")
    ledger, marks = rows(published(spark, "test_failed")), published(spark, "test_failed_marks").collect()

    def fail(*_):
        raise OSError("disk full")

    later = lines.withColumn("write_date", lines.write_date + dt.timedelta(days=900))
    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_with_entry", fail)
        with pytest.raises(OSError):
            load_changes(spark, moves, later, accounts, "test_failed")
    assert rows(published(spark, "test_failed")) == ledger and published(spark, "test_failed_marks").collect() == marks
    load_changes(spark, moves, later, accounts, "test_failed")
    assert len(rows(published(spark, "test_failed"))) > len(ledger)


def test_written_tables_have_a_stable_name(spark):
    table = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "id long, month date")
    jobs.write_table(table, "test_stable", ["month"], ["id"])
    assert published(spark, "test_stable").collect() == table.collect()
    empty = jobs.write_table(table.limit(0), "test_stable", ["month"], ["id"])
    assert empty.columns == ["id", "month"] and empty.count() == published(spark, "test_stable").count() == 0
    assert published(spark, "test_never_written") is None
