"""Column expressions for statuses, rounding and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.parsing import trim_white_space
from millrace.schema import COMPLETED, IN_PROGRESS, PENDING


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_key(c: Column | str) -> Column:
    """Status trimmed of white space and lower-cased, for comparisons."""
    return F.lower(trim_white_space(_col(c)))


def normalize_status(c: Column | str) -> Column:
    """Spell a status the standard way.

    Text that, trimmed and ignoring case, is Pending, In Progress or Completed
    is spelled that way; any other text is kept exactly as stored, and NULL
    stays NULL.
    """
    key = status_key(c)
    return (
        F.when(key == PENDING.lower(), F.lit(PENDING))
        .when(key == IN_PROGRESS.lower(), F.lit(IN_PROGRESS))
        .when(key == COMPLETED.lower(), F.lit(COMPLETED))
        .otherwise(_col(c))
    )


def is_active_status(c: Column | str) -> Column:
    """True for In Progress and Completed orders, which count as using material."""
    return status_key(c).isin(IN_PROGRESS.lower(), COMPLETED.lower())


def is_open_status(c: Column | str) -> Column:
    """True for Pending and In Progress orders, whose material is still to be used."""
    return status_key(c).isin(PENDING.lower(), IN_PROGRESS.lower())


def is_completed_status(c: Column | str) -> Column:
    return status_key(c) == COMPLETED.lower()
