"""Analyses that go beyond the marts.

By convention, a ``sales`` argument holds silver lines excluding cancellations. A ``purchases``
argument holds the same lines including duplicates, as returned by ``purchase_lines``.
"""
