"""Loan book analyses, implemented as DataFrame transformations.

Any key may be heavily skewed. Operators therefore aggregate before joining where possible, and otherwise
use ``skew.lookup_join`` and ``ordered.with_window_measures``, which split hot keys. Plain windows are used
only on data already aggregated by day or month, where the date range bounds the partition size.
"""
