"""Structured Streaming jobs over event messages.

Each module has a ``start`` function that takes a message source and a ``StreamOutput`` and returns
its running queries. Pass them to ``runner.supervise_queries`` or ``runner.run_until_shutdown``.
Restarting a job with the same output resumes from its checkpoint with exactly-once semantics.
"""
