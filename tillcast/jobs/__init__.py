"""Job entry points. Each job reads ``Inputs``, writes its tables under ``output`` and returns the main one.

A rerun replaces a job's tables atomically; see ``tillcast.sources.store``.
"""
