"""Streaming loads: the ledger from the line change feed, and restated ad spend.

Neither uses an event-time watermark: a late line version or a restated
spend day must still replace what is stored, at any lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.operators import ledger as ledger_ops
from folio.operators.marketing import parse_spend, spend_daily
from folio.plans.jobs import write_table
from folio.sources.schemas import AD_SPEND_TEXT, MOVE_LINES
from folio.sources.tables import read_table
from folio.streaming.state import VersionedState, run_upsert_stream


#: Input of a micro-batch, about.
BATCH_BYTES = 64 << 30


def _file_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The table as a stream, whether it is one Parquet file or a folder of part files.

    The bracket makes the path a pattern, which a stream accepts for a single file too. Batches are bounded by size.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def ledger_stream_load(spark: SparkSession, root: str, state_root: str) -> DataFrame:
    """Stream line versions into an upserted line table; the ledger joins it to posted entries.

    Restarting with the same ``state_root`` resumes from the checkpoint and
    never double counts: the state keeps one row per line id, the newest.
    """
    state = VersionedState(spark, f"{state_root}/lines", ["id"], "write_date")
    run_upsert_stream(_file_stream(spark, root, "move_lines", MOVE_LINES), state, lambda b: b, f"{state_root}/_checkpoint_lines")
    lines = state.current()
    if lines is None:
        lines = spark.createDataFrame([], MOVE_LINES)
    ledger = ledger_ops.ledger_lines(lines, read_table(spark, root, "moves"), read_table(spark, root, "ledger_accounts"))
    return write_table(ledger_ops.ledger_fact(ledger), "ledger_streamed")


def accepted_restatements(rows: DataFrame, days: int = 7) -> DataFrame:
    """Rows dated 1 to ``days`` days before their load's UTC date, with four fields."""
    parsed = parse_spend(rows)
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return parsed.filter(
        F.col("arity_ok") & (F.col("date") >= F.date_sub(load_day, days)) & (F.col("date") <= F.date_sub(load_day, 1))
    )


def ad_spend_restate_stream(spark: SparkSession, root: str, state_root: str, days: int = 7) -> DataFrame:
    state = VersionedState(spark, f"{state_root}/spend", ["date", "country", "platform", "account"], "loaded_at")
    run_upsert_stream(
        _file_stream(spark, root, "ad_spend_text", AD_SPEND_TEXT), state,
        lambda b: accepted_restatements(b, days), f"{state_root}/_checkpoint_spend",
    )
    current = state.current()
    if current is None:
        current = accepted_restatements(spark.createDataFrame([], AD_SPEND_TEXT), days)
    return write_table(spend_daily(current), "ad_spend_streamed")
