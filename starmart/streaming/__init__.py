"""Structured Streaming jobs that keep warehouse tables up to date.

Every `start_` function returns a running query. Without a trigger `interval` it processes the
available data and stops; with one, such as "1 minute", it keeps running. Restarting it on the same
warehouse resumes from its checkpoint. No job drops late-arriving rows.
"""
