"""Structured Streaming jobs: landing folders read as streams, state kept in tables.

Every stream runs ``foreachBatch`` handlers whose writes are scoped to the
micro-batch id and recorded in a ledger, so a batch replayed after a failure
or restart replaces its own output and never counts twice.
"""
