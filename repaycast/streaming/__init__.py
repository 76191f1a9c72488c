"""Incremental jobs: event counts maintained from a stream and profile versions merged in batches."""
