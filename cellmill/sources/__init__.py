"""Record sources: files, uploaded blocks, or any DataFrame.

Every source returns a DataFrame with a ``record`` column, plus ``source_id``, ``source``,
``position`` and ``ts`` where available.
"""
