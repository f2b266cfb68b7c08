"""Reading the region's input tables and writing the ledger."""
