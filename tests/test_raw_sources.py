"""Readers of raw records, files and sheets. Their content is made up for the test."""

import json
import os
from decimal import Decimal

from folio.operators.entities import clean_mapping
from folio.plans.storage import new_location
from folio.sources.erp import decode_records
from folio.sources.layouts import read_layouts


def test_false_is_empty_and_pairs_are_links(spark):
    records = [
        {"id": 7, "number": False, "ref": "false", "partner_id": [3, 'A "b", [c]\né'], "journal_id": False, "company_id": False, "date": "2024-02-29",
         "write_date": "2024-02-29 10:11:12.123456+00:00", "team": "", "invoice_date": False},
        {"id": 8, "partner_id": [4, False], "ref": "0"},
    ]
    rows = decode_records(spark.createDataFrame([(json.dumps(r),) for r in records] + [("no json",)], "value string"))
    first, second, third = rows.collect()
    assert (first.id, first.number, first.ref, first.partner_id, first.partner_name) == (7, None, "false", 3, 'A "b", [c]\né')
    assert (first.journal_id, first.company_id, first.team, first.invoice_date, str(first.date), first.write_date.microsecond) == (None, None, "", None, "2024-02-29", 123456)
    assert (second.id, second.partner_id, second.partner_name, second.ref) == (8, 4, None, "0") and set(third) == {None}


def write(path, name, text, encoding="utf-8"):
    folder = os.path.join(path.removeprefix("file://"), f"source_file={name}", "retailer=R01")
    os.makedirs(folder)
    with open(os.path.join(folder, "file.txt"), "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_every_layout_gives_the_same_table(spark):
    path = new_location(spark, "test-files")
    write(path, "plain", 'Fecha|Producto|Tienda|Unidades\r\n2024-01|"Té | ""x"""|Ñandú|1,5\r\n2024-01|"Té | ""x"""|Ñandú|2\r\n2024-02|B||-1\r\n', "latin-1")
    write(path, "late", 'Informe\n\n\nUnidades;Tienda;Producto;Fecha\n3,5;Ñandú;"Té | ""x""";2024-01\nUnidades;Tienda;Producto;Fecha\n-1;;B;2024-02\n;;C;2024-02\n9;TOTAL;;\n')
    write(path, "wide", 'Fecha;Producto;Ñandú;;Total\n2024-01;"Té | ""x""";3,5;;3,5\n2024-02;B;n.d.;-1;-1\nTOTAL;;3,5;-1;2,5\n')
    write(path, "outline", 'Ventas\nTienda / Producto;2024-01;2024-02;Total\nÑandú\n"Té | ""x""";3,5;;3,5\n(en blanco);;;\nB;;-1;-1\nTOTAL;3,5;-1;2,5\n')
    write(path, "unknown", "a;b\n1;2\n")
    sold, unreadable = read_layouts(spark, path)
    want = {("2024-01", 'Té | "x"', "Ñandú", Decimal("3.5")), ("2024-02", "B", None, Decimal(-1))}
    found = {}
    for r in sold.collect():
        found.setdefault(r.source_file, []).append((r.date, r["product"], r.store, r.units))
    assert {f: set(rows) for f, rows in found.items()} == dict.fromkeys(("plain", "late", "wide", "outline"), want)
    assert all(len(rows) == 2 for rows in found.values()) and [r.source_file for r in unreadable.collect()] == ["unknown"]


def test_outline_groups_span_the_blocks_of_a_file(spark):
    path, sizes = new_location(spark, "test-outline"), (1, 400, 3, 900)
    lines = [line for s, n in enumerate(sizes) for line in (f"store {s}", *(f"product {i};{i}" for i in range(n)))]
    write(path, "large", "\n".join(["Tienda / Producto;2024-01", *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        sold = read_layouts(spark, path)[0].groupBy("store").count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.store: r["count"] for r in sold} == {f"store {s}": n for s, n in enumerate(sizes)}


def test_mapping_keeps_the_first_row_of_a_name(spark):
    rows = [(3, " a b\t", "late"), (1, "a b", None), (2, "A b", " x "), (4, " ", "y"), (5, None, "z"), (6, "c", "")]
    got = clean_mapping(spark.createDataFrame(rows, "id long, name string, target string")).collect()
    assert sorted(map(tuple, got), key=str) == [("A b", "x", 0), ("a b", None, 1), ("c", None, 0)]
