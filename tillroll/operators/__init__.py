"""DataFrame operators of the reconciliation: each takes and returns a working ledger."""
