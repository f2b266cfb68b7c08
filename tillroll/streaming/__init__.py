"""Continuous reconciliation and reports over a stream of extracted lines."""
