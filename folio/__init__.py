"""folio: finance and sales analytics on Spark.

Turns ERP journal extracts and commercial feeds into a posted ledger, a
closed ledger with credit- and debit-note bridges, net sales dated to the
invoices they correct, kit-exploded sales, sales and accounting marts,
receivables aging, retail sell-out and replenishment and marketing spend.
Every operator is a function from DataFrames to a DataFrame; jobs in
``folio.plans`` and ``folio.streaming`` write the results.
"""

__all__ = ["settings"]
