"""Sinks: idempotent table merges, line sinks and topic relays."""
