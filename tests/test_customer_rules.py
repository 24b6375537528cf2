"""Customer categories and export destinations: each rule has a line that only it decides. Names are made up."""

import dataclasses
import datetime as dt

import pytest

from folio.operators.classification import customer_category, export_ledger
from folio.settings import DEFAULT

SETTINGS = dataclasses.replace(DEFAULT, customer_countries=(("%sol import%", "Ecuador"), ("%sol%", "Peru")))
ACCOUNTS = [
    (1, "Colombia"), (2, "Panamá"), (10, "Sol Importaciones"), (11, "[CLI-MAR-US] Mar"), (12, "Cadena [CLI-CAD-CO]"), (13, "Cadena"),
    (20, "Exportaciones"), (21, "Logistica Peru"), (22, "Ventas"), (30, "Mayoristas"), (31, "Consumidor final"),
]
PARTNERS = [(1, "Tienda", "Colombia", []), (2, "SÓL S.A.", "Colombia", []), (3, "Luna", "Chile", []), (4, "Mar", "Colombia", ["Exterior"])]
# partner, customer type, team, analytic country, customer, cost centre, channel -> category, destination
LINES = [
    ((1, "Distribuidor", None, 1, 10, None, None), ("Exportacion", "Ecuador")),  # the analytic customer's name, by the first pattern
    ((2, "Distribuidor", None, 1, None, None, None), ("Exportacion", "Peru")),  # the partner's name
    ((2, "Distribuidor", None, None, None, None, None), ("Distribuidor", None)),  # a name alone makes no export
    ((1, "Distribuidor", None, 1, 11, None, None), ("Exportacion", "United States")),  # the code
    ((1, "Distribuidor", None, 2, 12, None, None), ("Distribuidor", "Colombia")),  # the code overrules the analytic country
    ((1, "Distribuidor", None, 2, None, None, None), ("Exportacion", "Panamá")),  # the analytic country
    ((1, "Exterior", None, None, None, None, None), ("Exportacion", None)),  # the customer type
    ((4, "Distribuidor", "Tienda web", None, None, None, None), ("Exportacion", None)),  # the tag
    ((3, "Distribuidor", None, None, None, 20, None), ("Exportacion", "Chile")),  # the cost centre; the partner's country
    ((1, "Distribuidor", None, None, 13, 21, None), ("Distribuidor", "Peru")),  # a word in the cost centre
    ((1, "Distribuidor", "Tienda web", None, None, 22, None), ("Tienda web", None)),
    ((1, "Distribuidor", "Punto de venta", None, None, None, None), ("Call center", None)),
    ((1, "Consumidor final", None, None, None, None, 30), ("Call center", None)),
    ((1, None, None, None, None, None, 31), ("Call center", None)),
    ((1, "Grandes superficies", None, None, None, None, 30), ("Grandes superficies", None)),
    ((1, None, None, None, None, None, 30), ("Mayorista", None)),  # the channel, through an alias
    ((None, None, None, None, None, None, None), ("Call center", None)),
]


@pytest.fixture(scope="module")
def tables(spark):
    day = dt.date(2024, 1, 1)
    rows = [(i, i, day, 1.0, *line) for i, (line, _) in enumerate(LINES)]
    columns = "line_id long, move_id long, date date, net double, partner_id long, partner_type string, team string, country long, customer long, cost_centre long, channel long"
    return (
        spark.createDataFrame(rows, columns),
        spark.createDataFrame(PARTNERS, "id long, name string, country string, tag_names array<string>"),
        spark.createDataFrame(ACCOUNTS, "id long, name string"),
    )


def test_each_rule_decides_its_line(tables):
    lines, partners, analytic = tables
    found = customer_category(lines, partners, analytic, settings=SETTINGS)
    assert {r.line_id: r.category for r in found.collect()} == {i: category for i, (_, (category, _)) in enumerate(LINES)}
    sent = {r.line_id: r.destination for r in export_ledger(found, lines, partners, analytic, SETTINGS).collect()}
    assert sent == {i: country for i, (line, (category, country)) in enumerate(LINES) if category == "Exportacion" or line[4]}
