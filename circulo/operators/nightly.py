"""The nightly run: all incoming batches applied to the stored tables, in order.

Each step works on what the one before it stored.  Late returns are fined from the loans
and members as they were before the run, since a returned loan no longer shows a fee.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.operators.acquisitions import load_acquisitions
from circulo.operators.changes import change_counts
from circulo.operators.members import register_members, update_member_details
from circulo.operators.returns import apply_returns, fine_late_returns, returned_loans, unused_scans
from circulo.sources.outputs import ensure_checkpoint_dir
from circulo.sources.schemas import PRIMARY_KEYS

TABLES = ["members", "catalogue", "loans", "overdue_fines"]


def apply_batches(before: dict[str, DataFrame], batches: dict[str, DataFrame], store: Callable[[DataFrame, str], DataFrame]):
    """Returns ``(after, rejected)``: the next tables by name, and the rejected rows by table and batch.

    ``store`` writes a table under a name and reads it back.  Rejected rows have ``reasons``
    and no passwords.
    """
    members, catalogue, loans, fines = (before[name] for name in TABLES)
    ensure_checkpoint_dir(members.sparkSession)
    patched, refused_patches = update_member_details(members, batches["member_patches"])
    patched = store(patched, "steps/patched_members")
    joined, refused_applications = register_members(patched, batches["member_applications"])
    joined = store(joined, "steps/new_members")

    returned = returned_loans(loans, batches["loan_returns"])
    next_loans, released, _ = apply_returns(loans, returned, catalogue)
    released = store(released, "steps/released_items")
    received, refused_items = load_acquisitions(released, batches["acquisitions"])
    received = store(received, "steps/new_items")
    fined, refused_fines = fine_late_returns(loans, returned, members, fines)

    after = {
        "members": patched.unionByName(joined.select(members.columns)),
        "catalogue": released.unionByName(received.select(catalogue.columns)),
        "loans": next_loans,
        "overdue_fines": fines.unionByName(fined.select(fines.columns)),
    }
    rejected = {
        ("members", "patches"): refused_patches, ("members", "applications"): refused_applications, ("catalogue", "acquisitions"): refused_items,
        ("loans", "scans"): unused_scans(batches["loan_returns"], loans), ("overdue_fines", "fines"): refused_fines,
    }
    return ({name: store(df, name) for name, df in after.items()},
            {key: store(df, f"rejected/{key[1]}") for key, df in rejected.items()})


def report(before: dict[str, DataFrame], after: dict[str, DataFrame], rejected: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per table: rows before, added, changed and rejected."""
    def counted(name: str) -> DataFrame:
        return change_counts(before[name], after[name], PRIMARY_KEYS[name]).select(F.lit(name).alias("table_name"), "*")

    refused = reduce(DataFrame.unionByName, [df.select(F.lit(table).alias("table_name")) for (table, _), df in rejected.items()])
    return (reduce(DataFrame.unionByName, map(counted, TABLES))
            .join(refused.groupBy("table_name").agg(F.count("*").alias("rejected")), "table_name", "left").fillna(0, ["rejected"]))
