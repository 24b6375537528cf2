"""Hand-built registry records, partner files, certificates and payslips. People, tax ids and amounts are made up."""

from decimal import Decimal

from folio.operators import records


def test_best_record_and_the_ten_digit_retry(spark):
    partners = spark.createDataFrame([(1, "900.111.222-3"), (2, "9001112223"), (3, "77"), (4, None), (5, "900111222.0")], "id bigint, tax_id string")
    registry = spark.createDataFrame(
        [(1, "900111222", "old", "CANCELADA", "4645", "2025"), (2, "900111222", "vague", "ACTIVA", "9999", "2025"),
         (3, "900111222", "best", "Activa", "4645", "2019"), (4, "900111222", "older", "ACTIVA", "4645", "?"), (5, None, "none", "ACTIVA", "1", "2025")],
        "id bigint, tax_id string, name string, status string, industry_code string, last_renewal string")
    got = {r.partner_id: (r.registry_name, r.matched_by) for r in records.best_registry_record(partners, registry).collect()}
    assert got == {1: ("best", "tax_id"), 2: ("best", "without_last_digit"), 3: (None, None), 4: (None, None), 5: ("best", "tax_id")}


def test_enrichment_suffixes_clashes_and_reports_fan_out(spark):
    rows = spark.createDataFrame([("f", "1-2", "a"), ("f", None, "b"), ("g", "9", "c")], "source_file string, tax_id string, name string")
    extra = spark.createDataFrame([("1", "x", 5), ("1.0", "y", 6), (None, "z", 7)], "tax_id string, name string, size int")
    joined = records.enrich_by_tax_id(rows, extra)
    assert joined.columns == ["source_file", "tax_id", "name", "matched", "tax_id_extra", "name_extra", "size"]
    assert sorted((r.name, r.size or 0, r.matched) for r in joined.collect()) == [("a", 5, True), ("a", 6, True), ("b", 0, False), ("c", 0, False)]
    report = {r.source_file: tuple(r)[1:] for r in records.enrichment_report(rows, extra).collect()}
    assert report == {"f": (2, 1, 3, 50.0), "g": (1, 0, 1, 0.0)}


def test_certificates_take_the_second_tax_id(spark):
    text = "CERTIFICADO DE RETENCIÓN EN LA  FUENTE NIT\nA NIT: 1-1\nB NIT: 2-2\nMONTO DEL PAGO SUJETO A RETENCIÓN: $ 1.234,50\nRETENIDO Y CONSIGNADO:  $12,3"
    pages = spark.createDataFrame([(1, "d", 1, text), (2, "d", 2, "NIT: 1-1"), (3, "d", 3, None)], "id bigint, document string, page bigint, text string")
    got = {r.id: tuple(r)[3:] for r in records.withholding_certificates(pages).collect()}
    assert got[1] == ("FUENTE", "2-2", Decimal("1234.5"), Decimal("12.3"), False)
    assert got[2] == got[3] == (None, None, None, None, True)


def test_payslips(spark):
    words = [(420.0, 10.0, "Devengados"), (520.0, 11.0, "Deducciones"), (60.0, 20.0, "Leave"), (90.0, 21.5, "desde"), (100.0, 21.0, "2024-01-03"),
             (300.0, 20.5, "30"), (418.0, 21.9, "1,000.50"), (60.0, 30.0, "Health"), (523.0, 30.2, "40.00"),
             (60.0, 40.0, "Totales"), (418.0, 40.0, "1,000.50"), (523.0, 40.0, "40.00")]
    text = "Periodo Pago: 2024-01-01 - 2024-01-31\nEmpleado: Ana Paz \nCédula de ciudadanía: 7\n{}Totales COP {} 40.00\nTotal Neto COP 960.50"
    slips = spark.createDataFrame(
        [(1, text.format("CUNE: ab\n", "1,000.50"), words), (2, text.format("CUNE: ab\n", "1,000.50"), words), (3, text.format("", "1,003.00"), words),
         (4, None, None)],
        "id bigint, text string, words array<struct<x:double,y:double,text:string>>")
    headers = records.payslip_headers(slips)
    lines = records.payslip_lines(headers)
    assert sorted(r.slip_id for r in headers.collect()) == [1, 3, 4]
    assert [(r.concept, r.earning, r.deduction) for r in lines.filter("slip_id = 1").orderBy("line").collect()] == [
        ("Leave", Decimal("1000.5"), None), ("Health", None, Decimal("40"))]
    month = records.payroll_summary(headers, lines).filter("employee_id = '7'").first()
    assert (month.slips, month.earnings, month.deductions, month.net, month.off_totals) == (2, Decimal("2001"), 80, Decimal("1921"), 1)
    assert [tuple(c) for c in month.concepts] == [("Health", -80), ("Leave", Decimal("2001"))]
