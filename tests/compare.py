"""Multiset comparison of two DataFrames with the same columns."""

from collections import Counter


def _hashable(v):
    return tuple(_hashable(x) for x in v) if isinstance(v, list) else v


def rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_hashable(v) for v in r) for r in df.select(*cols).collect())


def assert_same_rows(got, want):
    assert sorted(got.columns) == sorted(want.columns), (got.columns, want.columns)
    g, w = rows(got, want.columns), rows(want)
    assert g == w, f"missing {list((w - g).items())[:3]}, unexpected {list((g - w).items())[:3]}"
