"""Registry records, partner files and the texts of certificates and payslips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from folio.functions.columns import col

# Industry codes that say nothing about a company.
UNINFORMATIVE = ("9999", "0000", "")
AMOUNT = r"([\d.,]+)"


def tax_id_digits(c: str | Column) -> Column:
    """Digits of a tax id without its '-d' check digit or the '.0' of a number read as text; NULL without digits."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(col(c)), r"\.0$", ""), r"-\s*\d$", "")
    digits = F.regexp_replace(bare, r"\D", "")
    return F.when(digits != "", digits)


def best_registry_record(partners: DataFrame, registry: DataFrame) -> DataFrame:
    """One business-registry record per partner: active first, then a telling industry code, then the latest renewal.

    A ten-digit tax id without a record is tried again without its last
    digit, which may be the check digit. Partners without a record stay.
    """
    code = F.trim(F.coalesce("industry_code", F.lit("")))
    rank = F.struct(
        F.coalesce(F.upper(F.trim("status")) == "ACTIVA", F.lit(False)).alias("active"),
        (~code.isin(*UNINFORMATIVE)).alias("informative"),
        F.coalesce(F.trim("last_renewal").try_cast("int"), F.lit(0)).alias("renewed"),
        F.col("id"),
    )
    record = F.struct(F.col("name").alias("registry_name"), "status", "industry_code", F.col("last_renewal"))
    best = registry.groupBy(tax_id_digits("tax_id").alias("registry_id")).agg(F.max_by(record, rank).alias("record")).filter("registry_id IS NOT NULL")
    keyed = partners.select(F.col("id").alias("partner_id"), tax_id_digits("tax_id").alias("tax_id"))
    shorter = F.when(F.length("tax_id") == 10, F.substring("tax_id", 1, 9))
    first = best.select(F.col("registry_id").alias("tax_id"), F.col("record").alias("_first"))
    second = best.select(F.col("registry_id").alias("_shorter"), F.col("record").alias("_second"))
    found = keyed.join(first, "tax_id", "left").withColumn("_shorter", F.when(F.col("_first").isNull(), shorter)).join(second, "_shorter", "left")
    return found.withColumn("r", F.coalesce("_first", "_second")).select(
        "partner_id", "tax_id", "r.*",
        F.when(F.col("_first").isNotNull(), "tax_id").when(F.col("_second").isNotNull(), "without_last_digit").alias("matched_by"),
    )


def enrich_by_tax_id(rows: DataFrame, extra: DataFrame, suffix: str = "_extra") -> DataFrame:
    """Left join two tables on their normalized ``tax_id``; columns of ``extra`` that clash get ``suffix``.

    Rows without a tax id match nothing. A row meets every row of ``extra`` with its tax id.
    """
    taken = {c.lower() for c in rows.columns}
    renamed = extra.select(
        tax_id_digits("tax_id").alias("_key"), F.lit(True).alias("matched"),
        *[F.col(c).alias(c + suffix if c.lower() in taken else c) for c in extra.columns],
    )
    keyed = rows.withColumn("_key", tax_id_digits("tax_id"))
    return keyed.join(renamed, "_key", "left").withColumn("matched", F.coalesce("matched", F.lit(False))).drop("_key")


def enrichment_report(rows: DataFrame, extra: DataFrame, file: str = "source_file") -> DataFrame:
    """Per file: rows, rows that find their tax id in ``extra``, the rate in percent, and rows after the join."""
    copies = extra.groupBy(tax_id_digits("tax_id").alias("_key")).agg(F.count("*").alias("copies"))
    joined = rows.withColumn("_key", tax_id_digits("tax_id")).join(copies, "_key", "left")
    counted = joined.groupBy(file).agg(
        F.count("*").alias("rows"), F.count("copies").alias("matched"), F.sum(F.coalesce("copies", F.lit(1))).alias("rows_after_join")
    )
    return counted.withColumn("match_rate", F.round(100 * F.col("matched") / F.col("rows"), 1))


def _found(text: str, pattern: str, group: int = 1) -> Column:
    value = F.regexp_extract(text, pattern, group)
    return F.when(value != "", value)


def _pesos(c: Column) -> Column:
    """Amounts written as 1.234.567,89."""
    return F.regexp_replace(F.regexp_replace(c, r"\.", ""), ",", ".").try_cast("decimal(18,4)")


def _us_amount(c: Column) -> Column:
    """Amounts written as 1,234,567.89."""
    return F.regexp_replace(c, ",", "").try_cast("decimal(18,4)")


def withholding_certificates(pages: DataFrame) -> DataFrame:
    """Per page: the tax withheld, who bore it, the base and the amount withheld.

    A page names the withholding company first, so the second tax id is the
    one wanted; pages without a second are flagged for review.
    """
    kind = F.regexp_replace(_found("text", r"CERTIFICADO DE RETENCIÓN EN\s+([A-ZÁÉÍÓÚÑ ]+)"), r"\s*\bNIT\b.*$", "")
    kind = F.trim(F.regexp_replace(F.regexp_replace(kind, r"\b(LA|EL|DEL|DE)\b", ""), r"\s+", " "))
    ids = F.regexp_extract_all("text", F.lit(r"NIT:?\s*([0-9.]+(?:-[0-9])?)"), F.lit(1))
    return pages.select("id", "document", "page", "text").withColumn("withheld_from", F.try_element_at(ids, F.lit(2))).select(
        "id", "document", "page", kind.alias("certificate_type"), "withheld_from",
        _pesos(_found("text", r"SUJETO A RETENCIÓN:\s*\$?\s*" + AMOUNT)).alias("base"),
        _pesos(_found("text", r"RETENIDO Y CONSIGNADO:\s*\$?\s*" + AMOUNT)).alias("withheld"),
        F.col("withheld_from").isNull().alias("needs_review"),
    )


def payslip_headers(slips: DataFrame) -> DataFrame:
    """One row per slip with the fields printed in its text; a slip filed twice (same code) counts once.

    Slips without a code can't be told apart and all stay.
    """
    fields = slips.select(
        F.col("id").alias("slip_id"), _found("text", r"CUNE:\s*([0-9a-fA-F]+)").alias("code"),
        F.expr(r"try_to_date(regexp_extract(text, r'Periodo Pago:\s*(\d{4}-\d{2}-\d{2})', 1), 'yyyy-MM-dd')").alias("period_start"),
        F.trim(_found("text", r"(?m)Empleado:[ \t]*(\S.*)$")).alias("employee"),
        _found("text", r"C[eé]dula de ciudadan[ií]a:\s*(\d+)").alias("employee_id"),
        _us_amount(_found("text", rf"Totales COP\s+{AMOUNT}\s+{AMOUNT}")).alias("printed_earnings"),
        _us_amount(_found("text", rf"Totales COP\s+{AMOUNT}\s+{AMOUNT}", 2)).alias("printed_deductions"),
        _us_amount(_found("text", rf"Total Neto COP\s+{AMOUNT}")).alias("printed_net"), "words",
    )
    copy = F.row_number().over(Window.partitionBy(F.coalesce("code", F.concat(F.lit("slip "), F.col("slip_id")))).orderBy("slip_id"))
    return fields.withColumn("_copy", copy).filter("_copy = 1").drop("_copy")


def payslip_lines(headers: DataFrame, line_gap: float = 2.0, column_reach: float = 60.0) -> DataFrame:
    """Earnings and deductions of each slip, read from the positions of its words.

    Words at most ``line_gap`` below the one before share a line. An amount
    belongs to the nearer of the two column headings, if within
    ``column_reach``. The words left of the first number name the concept;
    dates in it are dropped, so a concept keeps its name over months.
    """
    slip = Window.partitionBy("slip_id")
    placed = headers.select("slip_id", F.inline("words")).filter("text IS NOT NULL")
    drop = F.col("y") - F.lag("y").over(slip.orderBy("y", "x"))
    starts = placed.withColumn("_new", F.coalesce((drop > line_gap).cast("int"), F.lit(1)))
    heading = {side: F.min(F.when(F.col("text") == title, F.col("x"))).over(slip) for side, title in
               (("earnings_x", "Devengados"), ("deductions_x", "Deducciones"))}
    lines = starts.withColumns({"line": F.sum("_new").over(slip.orderBy("y", "x").rowsBetween(Window.unboundedPreceding, 0)), **heading})
    numeric = F.col("text").rlike(r"^[\d,]+(\.\d+)?$")
    to_earnings, to_deductions = F.abs(F.col("x") - F.col("earnings_x")), F.abs(F.col("x") - F.col("deductions_x"))
    side = F.when(numeric & (F.least(to_earnings, to_deductions) <= column_reach), F.when(to_earnings <= to_deductions, "earning").otherwise("deduction"))
    sided = lines.withColumns({"side": side, "number": numeric})
    word = F.struct("x", "text")
    grouped = sided.groupBy("slip_id", "line").agg(
        F.min(F.when(F.col("number"), F.col("x"))).alias("first_number"),
        F.sort_array(F.collect_list(word)).alias("words"),
        F.sum(F.when(F.col("side") == "earning", _us_amount(F.col("text")))).cast("decimal(18,4)").alias("earning"),
        F.sum(F.when(F.col("side") == "deduction", _us_amount(F.col("text")))).cast("decimal(18,4)").alias("deduction"),
    )
    named = F.array_join(F.transform(F.filter("words", lambda w: w["x"] < F.col("first_number")), lambda w: w["text"]), " ")
    dated = r"(?i)\s*(desde\s+|hasta\s+)?\d{4}-\d{2}-\d{2}"
    concept = F.trim(F.regexp_replace(F.regexp_replace(named, dated, ""), r"\s+", " "))
    return (
        grouped.filter("earning IS NOT NULL OR deduction IS NOT NULL").withColumn("concept", concept)
        .filter("NOT startswith(concept, 'Total')").select("slip_id", "line", "concept", "earning", "deduction")
    )


def payroll_summary(headers: DataFrame, lines: DataFrame, tolerance: int = 2) -> DataFrame:
    """Earnings, deductions and net per employee and month, with the amount of each concept.

    ``off_totals`` counts slips whose lines miss their printed totals by more than ``tolerance``.
    """
    zero = F.lit(0).cast("decimal(18,4)")
    per_slip = lines.groupBy("slip_id").agg(F.sum("earning").alias("earning"), F.sum("deduction").alias("deduction"))
    slips = headers.drop("words").join(per_slip, "slip_id", "left")
    off = (F.abs(F.coalesce("earning", zero) - F.col("printed_earnings")) > tolerance) | (
        F.abs(F.coalesce("deduction", zero) - F.col("printed_deductions")) > tolerance
    )
    key = ["employee_id", "month"]
    month = F.trunc("period_start", "month").alias("month")
    totals = slips.groupBy("employee_id", month).agg(
        F.max("employee").alias("employee"), F.count("*").alias("slips"),
        F.coalesce(F.sum("earning"), zero).cast("decimal(18,4)").alias("earnings"),
        F.coalesce(F.sum("deduction"), zero).cast("decimal(18,4)").alias("deductions"),
        F.count_if(F.coalesce(off, F.lit(False))).alias("off_totals"),
    ).withColumn("net", (F.col("earnings") - F.col("deductions")).cast("decimal(18,4)"))
    amount = (F.coalesce("earning", zero) - F.coalesce("deduction", zero)).alias("amount")
    by_concept = (
        lines.join(headers.select("slip_id", "employee_id", month), "slip_id").select(*key, "concept", amount)
        .groupBy(*key, "concept").agg(F.sum("amount").cast("decimal(18,4)").alias("amount"))
        .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("concept", "amount"))).alias("concepts"))
    )
    matched = (totals["employee_id"].eqNullSafe(by_concept["employee_id"])) & (totals["month"].eqNullSafe(by_concept["month"]))
    return totals.join(by_concept, matched, "left").select(
        totals["employee_id"], totals["month"], "employee", "slips", "earnings", "deductions", "net", "concepts", "off_totals"
    )
