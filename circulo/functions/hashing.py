"""Password hashes, salts and content digests.

Passwords are stored as the SHA-512 digest of the UTF-16LE bytes of the
password text followed by the salt text.  This single round is what the
library's stored hashes use, so it is kept for compatibility; it is not a
recommendation for new password storage.

Salts are upper-case GUID text.  A salt is derived from a random run nonce
and the row's id with SHA-256: it is fresh for every run, distinct between
rows, and the same if Spark recomputes a task, so the stored hash and the
stored salt always agree.

A table digest is the exact decimal sum of a 64-bit hash of each row.  It
depends only on the multiset of rows: any row order, file split or
partitioning gives the same value, while a changed, dropped or repeated row
changes it.  It detects damage, not deliberate tampering.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def password_hash(password: Column, salt: Column) -> Column:
    """64-byte SHA-512 of UTF-16LE(password || salt); null if either is null."""
    return F.unhex(F.sha2(F.encode(F.concat(password, salt), "UTF-16LE"), 512))


def new_run_nonce() -> str:
    """A random value drawn once per run on the Spark driver."""
    return secrets.token_hex(16)


def derived_guid(nonce: str, row_id: Column) -> Column:
    """An upper-case version-4-shaped GUID derived from ``nonce`` and ``row_id``."""
    h = F.upper(F.sha2(F.concat(F.lit(nonce + ":"), row_id.cast("string")), 256))
    variant = F.substring(F.lit("89AB"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of a whole row, as decimal(20,0).

    Every column is hashed in its native type, preceded by its null flag:
    nulls are skipped by the hash, so the flag is what tells ``(a, null)``
    from ``(null, a)``, and null from empty text.  Column order is part of
    the hash, so swapping two values changes it.
    """
    parts = []
    for name in df.columns:
        c = F.col(name)
        parts += [c.isNull(), c]
    return F.xxhash64(*parts).cast("decimal(20,0)")


def digest_columns(df: DataFrame) -> list[Column]:
    """Aggregates giving ``row_count`` and ``digest`` of a table in one pass.

    The digest is the exact decimal sum of the row hashes: at most 2^63 per
    row, so a trillion rows stay far inside decimal(38,0).
    """
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(row_hash(df)), F.lit(0).cast("decimal(38,0)")).cast("string").alias("digest"),
    ]
