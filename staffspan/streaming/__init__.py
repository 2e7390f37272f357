"""Structured Streaming jobs that incrementally update stored tables.

These jobs accept arbitrarily late data, so a watermark cannot bound a state store. They keep state
in tables instead, which support parallel scans and column pruning. ``queries`` replays a folder of
input tables through each job.
"""
