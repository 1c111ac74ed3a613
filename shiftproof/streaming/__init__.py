"""Structured Streaming versions of the loads, alerts and plan tracking.

Each sink function returns a writer that is ready to start, so the caller chooses the trigger.
"""
