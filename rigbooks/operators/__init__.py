"""Analyses implemented as DataFrame transformations.

Operators are independent of storage paths. They expect missing numeric values to be null rather
than NaN, as returned by the readers in :mod:`rigbooks.sources`. Most take ``keys``, the columns
that identify a fleet.
"""
