"""Keyed DataFrame operators.

Series operators take ``keys`` (a list of column names, possibly empty) so
that many series run at once; every window is partitioned by those keys and
ordered by the date, after the data has been reduced to one row per key and
period. A window partition therefore holds at most one series' calendar
(thousands of days, hundreds of months) however large the raw tables grow.
"""
