"""Structured Streaming jobs over the transaction feeds.

Ingest reads feed files as a stream and writes each id once into a ledger
table; the aggregates read that ledger as a stream in turn.  Every query
keeps its progress in a checkpoint folder, so it resumes after a stop
without losing or repeating rows.
"""
