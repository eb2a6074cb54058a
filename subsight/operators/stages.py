"""Lifecycle stage of every payment within its subscription.

A subscription is ``(email, package_id)``; its payments are ordered by
``paid_at`` (nulls last), then ``payment_id``. Each payment becomes

* ``promo``  - a promo payment (``promo = 1``);
* ``full``   - the first *eligible* payment: the conversion to full price;
* ``repeat`` - an autopay after the conversion: a renewal;
* ``other``  - anything else.

Three rules decide which payment is eligible:

* ``after_promo``      - a non-promo autopay with an earlier promo;
* ``promo_or_primary`` - as above, or a non-promo primary payment with no
  earlier promo;
* ``first_autopay``    - any non-promo autopay.

Nothing resets: a subscription has at most one ``full`` row.

The classic formulation is a running count over an ordered window. Here the
same answer comes from two per-subscription minimums - the order key of the
first promo and of the first eligible payment - joined back to the rows. Both
are plain aggregations with map-side partial aggregation and no sort, so a
subscription holding a large share of all rows is reduced in parallel instead
of being sorted inside one task, and the join-backs can be split by adaptive
skew handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.text import norm

RULES = ("after_promo", "promo_or_primary", "first_autopay")

#: Payment-type words of the export (after stripping and lower-casing).
AUTOPAY = "автоплатеж"
PRIMARY = "первичный"

SUBSCRIPTION = ("email", "package_id")


def order_key(paid_at: str = "paid_at", tie: str = "payment_id") -> Column:
    """Sortable key: paid_at with nulls last, then the tie-breaker."""
    return F.struct(F.col(paid_at).isNull().alias("n"), F.col(paid_at).alias("t"), F.col(tie).alias("id"))


def _eligible(rule: str) -> Column:
    """Whether a payment may be the conversion, given ``_fp``, its subscription's first promo key."""
    not_promo_auto = ~F.col("_promo") & F.col("_auto")
    if rule == "first_autopay":
        return not_promo_auto
    after_promo = F.coalesce(order_key() > F.col("_fp"), F.lit(False))
    eligible = not_promo_auto & after_promo
    if rule == "promo_or_primary":
        no_promo_before = F.col("_fp").isNull() | (order_key() < F.col("_fp"))
        eligible = eligible | (~F.col("_promo") & F.col("_prim") & no_promo_before)
    return eligible


def _with_kinds(payments: DataFrame) -> DataFrame:
    kind = norm("payment_type")
    return (payments
            .withColumn("_promo", F.coalesce(F.col("promo") == 1, F.lit(False)))
            .withColumn("_auto", F.coalesce(kind == AUTOPAY, F.lit(False)))
            .withColumn("_prim", F.coalesce(kind == PRIMARY, F.lit(False))))


def _stage(rule: str, first: str) -> Column:
    """A payment's stage, given ``_fp`` and in ``first`` the key of its subscription's first eligible payment."""
    return (F.when(F.col("_promo"), "promo")
            .when(_eligible(rule) & (order_key() == F.col(first)), "full")
            .when(F.col("_auto") & F.coalesce(order_key() > F.col(first), F.lit(False)), "repeat")
            .otherwise("other"))


def _check(rule: str) -> None:
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")


def classify_payments(payments: DataFrame, rule: str = "after_promo",
                      keys=SUBSCRIPTION, stage_col: str = "stage") -> DataFrame:
    """Add ``stage_col`` to each payment (one row per payment, keys non-null)."""
    _check(rule)
    keys = list(keys)
    df = _with_kinds(payments)
    key_type = payments.select(order_key().alias("k")).schema["k"].dataType

    if rule == "first_autopay":
        per_sub = df.groupBy(*keys).agg(
            F.min(F.when(_eligible(rule), order_key())).alias("_fe"),
            F.lit(None).cast(key_type).alias("_fp"))
    else:
        first_promo = df.groupBy(*keys).agg(F.min(F.when(F.col("_promo"), order_key())).alias("_fp"))
        per_sub = df.join(first_promo, keys).groupBy(*keys).agg(
            F.min(F.when(_eligible(rule), order_key())).alias("_fe"),
            F.max("_fp").alias("_fp"))
    # One join of the rows with both per-subscription minimums.
    return df.join(per_sub, keys).withColumn(stage_col, _stage(rule, "_fe")).select(*payments.columns, stage_col)


def classify_by_rules(payments: DataFrame, rules: Mapping[str, str], columns: Sequence[str], keys=SUBSCRIPTION) -> DataFrame:
    """``columns`` of each payment and its stage under several rules: ``rules`` names the rule of each new column.

    The same stages as those of :func:`classify_payments`, for results that are
    stored whole: all rules share the first promos and both joins. The first
    eligible payment is taken with all its columns, not its key alone, so both
    joins read the same columns and Spark shuffles the rows once for the two.
    """
    for rule in rules.values():
        _check(rule)
    keys = list(keys)
    df = _with_kinds(payments).select(*columns, "_promo", "_auto", "_prim")
    first_promo = df.groupBy(*keys).agg(F.min(F.when(F.col("_promo"), order_key())).alias("_fp"))
    row = F.struct(order_key().alias("key"), *[c for c in df.columns if c not in keys])
    per_sub = df.join(first_promo, keys).groupBy(*keys).agg(
        F.max("_fp").alias("_fp"), *[F.min(F.when(_eligible(rule), row)).alias(f"_first_{name}") for name, rule in rules.items()])
    return df.join(per_sub, keys).select(
        *columns, *[_stage(rule, f"_first_{name}.key").alias(name) for name, rule in rules.items()])
