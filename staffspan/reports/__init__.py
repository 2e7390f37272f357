"""Report functions that transform input DataFrames into a result DataFrame.

``as_of`` is the reporting date and defaults to the extract date. ``queries`` runs each report on a
folder of input tables.
"""
