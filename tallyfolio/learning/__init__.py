"""Models fitted to the price history and the ledger."""
