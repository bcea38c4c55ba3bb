"""Persisted tables that are updated incrementally, one batch at a time.

Every store has an idempotent ``merge`` that is safe to replay or to retry after an interruption.
When a result table cannot be updated from its own contents, the batch is first written to an
append-only *ledger*. The result table then applies all unprocessed ledger commits and records the
last ledger commit ID as its own. Batch upserts and streaming jobs share these stores.
"""
