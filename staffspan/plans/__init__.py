"""Batch jobs that write tables. ``queries`` runs each job on a folder of input tables."""
