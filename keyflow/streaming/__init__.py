"""Structured Streaming jobs: restartable ingest, durable sinks and live keyed state.

Every job takes its source as a streaming DataFrame plus explicit output and
checkpoint folders; restarting with the same checkpoint resumes where the
previous run stopped.
"""
