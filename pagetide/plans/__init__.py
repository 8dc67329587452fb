"""Runnable jobs: each takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs build their plan lazily; only jobs whose purpose is to write (loading
the store, exporting it, fetching files) run actions themselves.
"""
