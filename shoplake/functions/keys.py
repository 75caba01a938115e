"""Deterministic, UUID-shaped keys.

A generated key is the MD5 of its kind, the batch and the request, laid out as
8-4-4-4-12 hex digits. Re-running a batch (or a retried task) therefore gives
the same keys, and parents and children written by different jobs agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(*parts: Column | str) -> Column:
    """A UUID-shaped string derived from the given values (NULLs read as empty)."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    h = F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def request_key(kind: str, batch_id: str, request_id: Column) -> Column:
    """The key of kind ``kind`` created by request ``request_id`` of batch ``batch_id``."""
    return uuid_from(kind, batch_id, request_id)
