"""Member maintenance in batches: registration, change requests, password hashes.

The library registers and patches members one call at a time; here a whole
batch is judged at once.  Row rules (required fields, declared lengths, date
text, email pattern) are evaluated per row; clashes with existing members are
found by joining on folded username and email; clashes inside the batch are
resolved in submission order.  Accepted rows get dense new keys and, for
registrations, a fresh salt and a SHA-512 password hash.  Rejected rows are
returned with their reasons and never with their passwords.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.functions.dates import bad_date, parse_loose_date
from circulo.functions.hashing import derived_guid, new_run_nonce, password_hash
from circulo.functions.text import email_ok, fold, too_long
from circulo.operators.ids import assign_dense_ids
from circulo.sources.outputs import materialize
from circulo.sources.schemas import MEMBER_INPUT_LIMITS, MEMBERS

APPLICATION_REQUIRED = ["username", "password", "first_name", "last_name", "address_1",
                        "postcode", "dob", "date_joined"]
APPLICATION_DATES = ["dob", "date_joined", "date_left"]
PATCH_FIELDS = ["username", "password", "first_name", "middle_name", "last_name", "address_1",
                "address_2", "city", "postcode", "dob", "email", "telephone", "date_joined",
                "date_left"]
MEMBER_COLUMNS = [f.name for f in MEMBERS.fields]


def _reasons(*tagged: Column) -> Column:
    """Sorted distinct reasons out of ``when(cond, reason)`` columns."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*tagged))))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def _taken_keys(members: DataFrame, column: str, out: str, wanted: DataFrame) -> DataFrame:
    """Folded non-null values of a member column that also occur in ``wanted._k``, flagged.

    The member side is first cut down to the batch's keys with a semi join,
    which adaptive execution runs as a broadcast of the (small) batch keys
    when their runtime size allows, so the members table is not shuffled.
    """
    keys = members.select(fold(column).alias("_k")).where(F.col("_k").isNotNull())
    batch_keys = wanted.where(F.col("_k").isNotNull()).distinct()
    return keys.join(batch_keys, "_k", "left_semi").distinct().withColumn(out, F.lit(True))


def application_reasons(members: DataFrame, applications: DataFrame) -> DataFrame:
    """Every application with the sorted reasons it would be rejected for.

    ``duplicate_in_batch`` marks an application whose folded username or
    folded non-null email is also held by an application of lower id that
    passes every other rule.
    """
    apps = (applications
            .withColumn("_fu", fold("username"))
            .withColumn("_fe", fold("email")))
    taken_u = _taken_keys(members, "username", "_utaken", apps.select(F.col("_fu").alias("_k")))
    taken_e = _taken_keys(members, "email", "_etaken", apps.select(F.col("_fe").alias("_k")))
    apps = (apps.join(taken_u.withColumnRenamed("_k", "_fu"), "_fu", "left")
                .join(taken_e.withColumnRenamed("_k", "_fe"), "_fe", "left"))
    row_rules = [
        F.when(_any([F.col(c).isNull() for c in APPLICATION_REQUIRED]), F.lit("not_null")),
        F.when(_any([too_long(c, n) for c, n in MEMBER_INPUT_LIMITS.items()]), F.lit("too_long")),
        F.when(_any([bad_date(c) for c in APPLICATION_DATES]), F.lit("bad_date")),
        F.when(~email_ok(F.col("email")), F.lit("bad_email")),
        F.when(F.col("_utaken"), F.lit("username_taken")),
        F.when(F.col("_etaken"), F.lit("email_taken")),
    ]
    # The judged batch feeds the in-batch duplicate test and the result.
    # It is stored without the passwords, which no later rule needs.
    apps = materialize(apps.withColumn("_base", _reasons(*row_rules)).drop("password"))
    passing = apps.where(F.size("_base") == 0)
    first_user = passing.where(F.col("_fu").isNotNull()).groupBy("_fu").agg(F.min("application_id").alias("_first_u"))
    first_email = passing.where(F.col("_fe").isNotNull()).groupBy("_fe").agg(F.min("application_id").alias("_first_e"))
    apps = apps.join(first_user, "_fu", "left").join(first_email, "_fe", "left")
    dup = (F.coalesce(F.col("_first_u") < F.col("application_id"), F.lit(False))
           | F.coalesce(F.col("_first_e") < F.col("application_id"), F.lit(False)))
    reasons = F.array_sort(F.array_distinct(F.concat(
        "_base", F.array_compact(F.array(F.when(dup, F.lit("duplicate_in_batch")))))))
    return (apps.withColumn("reasons", reasons)
                .drop("_fu", "_fe", "_utaken", "_etaken", "_base", "_first_u", "_first_e"))


def validate_applications(members: DataFrame, applications: DataFrame) -> DataFrame:
    """One verdict per application: accepted exactly when it has no reasons."""
    judged = application_reasons(members, applications)
    return judged.select("application_id", (F.size("reasons") == 0).alias("accepted"), "reasons")


def validate_applications_atomic(members: DataFrame, applications: DataFrame) -> DataFrame:
    """Judge the batch as one multi-row insert: all accepted, or none.

    ``batch_failures`` is a scalar subquery over the judged batch, so no row
    is collected to the Spark driver.
    """
    judged = materialize(validate_applications(members, applications))
    failures = judged.where(~F.col("accepted")).select(F.count(F.lit(1))).scalar()
    return judged.select("application_id", (failures == 0).alias("accepted"), "reasons",
                         failures.cast("long").alias("batch_failures"))


def register_members(members: DataFrame, applications: DataFrame, nonce: str | None = None):
    """Accepted applications as new member rows, and the rejected ones with reasons.

    Returns ``(accepted, rejected)``.  ``accepted`` has ``application_id`` and
    every member column: keys continue after the largest member id in
    application order, each row gets a salt derived from the run nonce and
    its application id, and the hash is computed from that same salt.
    ``rejected`` keeps every application column except the password.
    """
    nonce = nonce or new_run_nonce()
    salt = derived_guid(nonce, F.col("application_id"))
    hashed = applications.withColumn("salt", salt).withColumn("password_hash", password_hash(F.col("password"), salt))
    judged = application_reasons(members, hashed)
    accepted = judged.where(F.size("reasons") == 0).drop("reasons")
    start = members.select(F.max("member_id")).scalar()
    numbered = assign_dense_ids(accepted, "application_id", "member_id", start)
    new_rows = numbered.select(
        "application_id", "member_id", "username", "password_hash", "salt",
        "first_name", "middle_name", "last_name", "address_1", "address_2", "city", "postcode",
        parse_loose_date("dob").alias("dob"), "email", "telephone",
        parse_loose_date("date_joined").alias("date_joined"),
        parse_loose_date("date_left").alias("date_left"))
    rejected = judged.where(F.size("reasons") > 0).drop("salt", "password_hash")
    return new_rows, rejected


def _earliest_other(rows: DataFrame, key: str) -> DataFrame:
    """Per row: the smallest patch id sharing ``key`` that belongs to another member.

    Computed with two aggregations per key (the earliest patch, and the
    earliest patch of any other member), never by pairing rows.
    """
    keyed = rows.where(F.col(key).isNotNull()).select(key, "patch_id", "member_id")
    first = keyed.groupBy(key).agg(F.min(F.struct("patch_id", "member_id")).alias("_first"))
    second = (keyed.join(first, key)
                   .where(F.col("member_id") != F.col("_first.member_id"))
                   .groupBy(key).agg(F.min("patch_id").alias("_second")))
    return first.join(second, key, "left").select(
        key, F.col("_first.patch_id").alias("_p1"), F.col("_first.member_id").alias("_m1"), "_second")


def _blocked_flags(targets: DataFrame, blockers: DataFrame, out: str) -> DataFrame:
    """Flag targets that share a folded username or email with an earlier blocker of another member."""
    flagged = targets
    conds = []
    for key in ["_fu", "_fe"]:
        eo = _earliest_other(blockers, key).withColumnRenamed("_p1", f"_p1{key}") \
            .withColumnRenamed("_m1", f"_m1{key}").withColumnRenamed("_second", f"_s{key}")
        flagged = flagged.join(eo, key, "left")
        earliest = F.when(F.col(f"_m1{key}") != F.col("member_id"), F.col(f"_p1{key}")) \
            .otherwise(F.col(f"_s{key}"))
        conds.append(F.coalesce(earliest < F.col("patch_id"), F.lit(False)))
        flagged = flagged.withColumn(f"_b{key}", conds[-1])
    flagged = flagged.withColumn(out, F.col("_b_fu") | F.col("_b_fe"))
    return flagged.drop(*[c for c in flagged.columns if c.startswith(("_p1_", "_m1_", "_s_", "_b_"))])


def patch_row_reasons(members: DataFrame, patches: DataFrame) -> DataFrame:
    """Patches with the reasons that do not depend on other patches, plus folded keys."""
    stored = members.select("member_id", F.col("salt").alias("_salt"), F.lit(True).alias("_known"))
    p = (patches.withColumn("_fu", fold("username")).withColumn("_fe", fold("email"))
                .join(stored, "member_id", "left"))
    taken = []
    for col, key, reason in [("username", "_fu", "username_taken"), ("email", "_fe", "email_taken")]:
        wanted = p.select(key).where(F.col(key).isNotNull()).distinct()
        holders = (members.select(fold(col).alias(key), "member_id").where(F.col(key).isNotNull())
                          .join(wanted, key, "left_semi")
                          .groupBy(key).agg(F.min("member_id").alias(f"_min{key}"),
                                            F.max("member_id").alias(f"_max{key}")))
        p = p.join(holders, key, "left")
        clash = (F.col(f"_min{key}") != F.col("member_id")) | (F.col(f"_max{key}") != F.col("member_id"))
        taken.append(F.when(F.coalesce(clash, F.lit(False)), F.lit(reason)))
    rules = [
        F.when(F.col("_known").isNull(), F.lit("unknown_member")),
        F.when(_any([too_long(c, n) for c, n in MEMBER_INPUT_LIMITS.items()]), F.lit("too_long")),
        F.when(~email_ok(F.col("email")), F.lit("bad_email")),
        F.when(F.col("password").isNotNull() & F.col("_salt").isNull() & F.col("_known").isNotNull(),
               F.lit("missing_salt")),
        *taken,
    ]
    p = p.withColumn("reasons", _reasons(*rules))
    return p.drop("_known", "_min_fu", "_max_fu", "_min_fe", "_max_fe")


def resolve_patch_clashes(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidate patches into accepted and rejected, in patch order.

    A candidate is rejected when an accepted patch of lower id, for another
    member, sets the same folded username or email.  Each round accepts the
    candidates that no undecided or accepted earlier patch could block and
    rejects those an accepted one blocks; rounds repeat until none is
    undecided.  Every round is a few aggregations and joins, checkpointed to
    keep the plan short; chains of clashes are rare, so rounds are few.
    """
    cols = ["patch_id", "member_id", "_fu", "_fe"]
    undecided = candidates.select(*cols).checkpoint()
    accepted = None
    rejected = None
    while True:
        if undecided.isEmpty():
            break
        pool = undecided if accepted is None else undecided.unionByName(accepted)
        by_any = _blocked_flags(undecided, pool, "_by_any")
        if accepted is not None:
            by_acc = _blocked_flags(undecided.select("patch_id", "member_id", "_fu", "_fe"), accepted, "_by_acc")
            flags = by_any.join(by_acc.select("patch_id", "_by_acc"), "patch_id")
        else:
            flags = by_any.withColumn("_by_acc", F.lit(False))
        flags = flags.checkpoint()
        newly_ok = flags.where(~F.col("_by_any")).select(*cols)
        newly_bad = flags.where(F.col("_by_acc")).select(*cols)
        accepted = newly_ok if accepted is None else accepted.unionByName(newly_ok)
        rejected = newly_bad if rejected is None else rejected.unionByName(newly_bad)
        accepted = accepted.checkpoint()
        rejected = rejected.checkpoint()
        undecided = flags.where(F.col("_by_any") & ~F.col("_by_acc")).select(*cols).checkpoint()
    empty = candidates.select(*cols).limit(0)
    return (accepted if accepted is not None else empty,
            rejected if rejected is not None else empty)


def update_member_details(members: DataFrame, patches: DataFrame):
    """Apply change requests; returns ``(next_members, rejected_patches)``.

    Each field takes the value of the latest accepted patch that sets it, or
    keeps its stored value; nothing is ever set to null.  A new password is
    hashed with the member's stored salt, which never changes.
    """
    hashed = patch_row_reasons(members, patches).withColumn("password_hash", password_hash(F.col("password"), F.col("_salt")))
    judged = materialize(hashed.drop("password", "_salt"))
    fields = [f if f != "password" else "password_hash" for f in PATCH_FIELDS]
    candidates = judged.where(F.size("reasons") == 0)
    accepted_ids, clashed = resolve_patch_clashes(candidates)
    accepted = candidates.join(accepted_ids.select("patch_id"), "patch_id", "left_semi")
    latest = accepted.groupBy("member_id").agg(*[
        F.max(F.when(F.col(f).isNotNull(), F.struct("patch_id", f)))[f].alias(f"_new_{f}")
        for f in fields])
    m = members.join(latest, "member_id", "left")
    out = []
    for c in MEMBER_COLUMNS:
        if c in fields:
            out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    next_members = m.select(*out)
    clash_rows = judged.join(clashed.select("patch_id"), "patch_id", "left_semi").withColumn(
        "reasons", F.array(F.lit("duplicate_in_batch")))
    rejected = (judged.where(F.size("reasons") > 0).unionByName(clash_rows)
                      .drop("password_hash", "_fu", "_fe"))
    return next_members, rejected


def patch_password_hashes(members: DataFrame, patches: DataFrame) -> DataFrame:
    """Hash of every new password in the change requests, with the member's stored salt."""
    salts = members.select("member_id", "salt")
    return (patches.where(F.col("password").isNotNull())
                   .select("patch_id", "member_id", "password")
                   .join(salts, "member_id")
                   .select("patch_id", "member_id",
                           password_hash(F.col("password"), F.col("salt")).alias("password_hash")))
