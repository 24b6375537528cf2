"""Hand-built cases of the credit-note bridge's reference tier."""

import datetime as dt

from folio.operators import documents

POSTED = "id bigint, doc_kind string, invoice_date date, number string, partner_id bigint, reversed_entry_id bigint, ref string"
D = dt.date(2024, 3, 1)


def _bridge(spark, moves, recs=()):
    posted = spark.createDataFrame(moves, POSTED)
    ledger = spark.createDataFrame([], "line_id bigint, move_id bigint, is_receivable boolean")
    rec = spark.createDataFrame(list(recs), "id bigint, debit_line_id bigint, credit_line_id bigint, amount decimal(18,4)")
    rows = documents.credit_note_bridge(posted, ledger, rec).collect()
    return sorted((r.note_id, r.invoice_id, r.method) for r in rows)


def test_reference_finds_regular_and_irregular_numbers(spark):
    moves = [
        (1, "invoice", D, "INV/2024/00000012", 7, None, None),
        (2, "invoice", D, "FE 9565", 7, None, None),
        (3, "invoice", D, "INV/2024/00000012", 8, None, None),  # same number, other partner
        (10, "credit_note", D, "RINV/2024/1", 7, None, "Devolucion INV/2024/00000012 parcial"),
        (11, "credit_note", D, "RINV/2024/2", 7, None, "anula FE 9565, cliente"),
        (12, "credit_note", D, "RINV/2024/3", 7, None, "INV/2024/00000012 y FE 9565"),  # two hits: no link
        (13, "credit_note", D, "RINV/2024/4", 7, None, "INV/2024/0000001"),  # a prefix of a number is no hit
        (14, "credit_note", D, "RINV/2024/5", 7, 1, "FE 9565"),  # reversal id wins over the reference
    ]
    assert _bridge(spark, moves) == [(10, 1, "reference"), (11, 2, "reference"), (14, 1, "reversal")]


def test_number_inside_a_longer_code_still_matches(spark):
    moves = [
        (1, "invoice", D, "INV/2024/00000012", 7, None, None),
        (10, "credit_note", D, "R1", 7, None, "XINV/2024/000000123"),
    ]
    assert _bridge(spark, moves) == [(10, 1, "reference")]


def test_short_reference_and_no_irregular_numbers(spark):
    moves = [
        (2, "invoice", D, "FE 9565", 7, None, None),
        (10, "credit_note", D, "R1", 7, None, "FE"),
        (11, "credit_note", D, "R2", 7, None, ""),
    ]
    assert _bridge(spark, moves) == []
