"""Structured Streaming versions of the live jobs.

Each stream keeps its progress and state in a checkpoint folder, so a stopped
query restarted on the same folders neither loses nor repeats input.
"""
