"""Shared by the tests of this folder."""


def in_order(rows):
    """Rows sorted with missing values first."""
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is not None, x) for x in r))
