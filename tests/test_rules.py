"""Hand-built cases of manual corrections and report-tree flattening."""

from folio.operators import classification

CORRECTIONS = "id bigint, table_name string, key_column string, key_value bigint, field string, value string, active boolean"


def test_report_tree_first_candidate_with_rules(spark):
    lines = spark.createDataFrame(
        [
            (1, 1, None, "Result", None),
            (1, 2, 1, "Expenses", None),
            (1, 3, 2, "Admin", "51\\(5160,5165) + 5305"),
            (1, 4, 2, "Depreciation", "5160 + 5165"),
            (1, 5, None, "Loose", "42"),
            (2, 9, None, "Older layout", "4"),
            (3, 1, None, "Empty layout", None),
        ],
        "report_id bigint, line_id bigint, parent_id bigint, name string, formula string",
    )
    candidates = spark.createDataFrame([("pnl", 1, 3), ("pnl", 2, 1), ("pnl", 3, 2)], "statement string, rank int, report_id bigint")
    got = sorted(
        (r.prefix, tuple(r.exclusions), r.leaf, r.parent, r.root) for r in classification.report_tree_rules(lines, candidates).collect()
    )
    assert got == [
        ("42", (), "Loose", "Loose", "Loose"),
        ("51", ("5160", "5165"), "Admin", "Expenses", "Result"),
        ("5160", (), "Depreciation", "Expenses", "Result"),
        ("5165", (), "Depreciation", "Expenses", "Result"),
        ("5305", ("5160", "5165"), "Admin", "Expenses", "Result"),
    ]
