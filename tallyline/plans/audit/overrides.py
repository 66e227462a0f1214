"""Audit how the override feed changes the base feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import (
    exact_sum,
    is_debit_or_credit,
    is_credit,
    is_debit,
    truncate_amount,
)
from tallyline.functions.rows import explode_rows
from tallyline.functions.text import matching_condition_names
from tallyline.operators.merging import (
    arrival_order,
    max_row_by,
    pair_feeds,
    priority_order,
    recency_order,
)
from tallyline.schema import (
    BASE,
    CREDIT,
    DEBIT,
    FEEDS,
    OVERRIDE,
    RECEIPT_FIELDS,
    RECEIPT_VALUES,
    SUMMARY_METRICS,
    SUMMARY_KEYS,
    TOTAL_TYPE,
)

BRIDGE_KEYS = ("date", "client_code", "client_type")


def find_overridden_receipts(staged_df: DataFrame) -> DataFrame:
    """Return each overridden receipt's old and new values and its debit and credit deltas."""
    base, override = F.col("base"), F.col("override")

    def amount_delta(client_type: str) -> Column:
        before, after = (
            F.when(row["client_type"] == client_type, row["amount"])
            for row in (base, override)
        )
        return (after.otherwise(0) - before.otherwise(0)).cast(TOTAL_TYPE)

    overridden_df = pair_feeds(staged_df).filter(
        base.isNotNull() & override.isNotNull()
    )
    changed_fields = matching_condition_names(
        {name: base[name] != override[name] for name in RECEIPT_VALUES}
    )
    return overridden_df.select(
        "stt",
        *(base[name].alias(f"old_{name}") for name in RECEIPT_VALUES),
        *(override[name].alias(f"new_{name}") for name in RECEIPT_VALUES),
        changed_fields.alias("changed_fields"),
        amount_delta(DEBIT).alias("debit_change"),
        amount_delta(CREDIT).alias("credit_change"),
    )


def reconcile_feeds(staged_df: DataFrame) -> DataFrame:
    """Count single-feed, matching, changed and backdated receipts per billing date."""
    base, override = F.col("base"), F.col("override")
    in_both = base.isNotNull() & override.isNotNull()
    by_date = pair_feeds(staged_df).groupBy(
        F.coalesce(override["date"], base["date"]).alias("date")
    )
    return by_date.agg(
        F.count_if(override.isNull()).alias("base_only"),
        F.count_if(base.isNull()).alias("override_only"),
        F.count_if(in_both & _fields_match(RECEIPT_VALUES)).alias("confirmed"),
        F.count_if(in_both & ~_fields_match(RECEIPT_VALUES)).alias("changed"),
        F.count_if(override["date"] < base["date"]).alias("back_dated"),
    )


def bridge_totals(staged_df: DataFrame) -> DataFrame:
    """Compute the adjustments from base total to billed total per date, client and type."""
    base, override = F.col("base"), F.col("override")
    in_both = base.isNotNull() & override.isNotNull()
    keys_differ = in_both & ~_fields_match(BRIDGE_KEYS)
    keys_match = in_both & _fields_match(BRIDGE_KEYS)
    metrics = (
        "base_total",
        "moved_out",
        "moved_in",
        "repriced",
        "added",
        "final_total",
    )

    def build_entry(row: Column, **amounts: Column) -> dict:
        return (
            {name: row[name] for name in BRIDGE_KEYS} | dict.fromkeys(metrics) | amounts
        )

    base_entry = build_entry(
        base,
        base_total=base["amount"],
        moved_out=F.when(keys_differ, base["amount"]),
        final_total=F.when(override.isNull(), base["amount"]),
    )
    override_entry = build_entry(
        override,
        moved_in=F.when(keys_differ, override["amount"]),
        repriced=F.when(keys_match, override["amount"] - base["amount"]),
        added=F.when(base.isNull(), override["amount"]),
        final_total=override["amount"],
    )
    entries_df = pair_feeds(staged_df).select(
        explode_rows([base_entry, override_entry])
    )
    return (
        entries_df.filter(is_debit_or_credit())
        .groupBy(*BRIDGE_KEYS)
        .agg(*(exact_sum(m).alias(m) for m in metrics))
    )


def find_conflicting_receipts(staged_df: DataFrame) -> DataFrame:
    """Find receipts with conflicting versions on their latest date within a feed.

    These ties are broken by arrival order.
    """
    last_arrival = F.max(F.struct(*arrival_order(staged_df))).alias("arrival")
    variants_df = staged_df.groupBy("feed", *RECEIPT_FIELDS).agg(last_arrival)
    daily_df = variants_df.groupBy("feed", "stt", "date").agg(
        F.count("*").alias("n_variants"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.max_by("amount", "arrival").alias("chosen_amount"),
    )
    metrics = ["n_variants", "min_amount", "max_amount", "chosen_amount"]
    base, override = F.col("base"), F.col("override")
    receipts_df = daily_df.groupBy("stt").agg(
        max_row_by(["date"], metrics, where=F.col("feed") == BASE).alias("base"),
        max_row_by(["date"], metrics, where=F.col("feed") == OVERRIDE).alias(
            "override"
        ),
    )
    feed_rows = [
        {"feed": BASE, "latest": base, "affects_billing": override.isNull()},
        {"feed": OVERRIDE, "latest": override, "affects_billing": True},
    ]
    conflicts_df = receipts_df.select("stt", explode_rows(feed_rows)).filter(
        "latest.n_variants > 1"
    )
    return conflicts_df.select("feed", "stt", "latest.*", "affects_billing")


def policy_differences(cleaned_df: DataFrame) -> DataFrame:
    """Return the summary rows that differ between merging by priority and by recency.

    The recency summary is the priority summary plus a delta, signed by `change`: -1 for a dropped
    version and 1 for its replacement. Totals shared by both policies are thus shuffled only once.
    """
    priority, recency, change, amount = map(
        F.col, ("priority", "recency", "change", "amount")
    )
    versions_differ = priority != recency
    versions = [
        {"version": priority, "change": F.when(versions_differ, -1).otherwise(0)},
        {"version": recency, "change": F.when(versions_differ, 1)},
    ]
    entries_df = (
        _deduplicate_by_policy(cleaned_df)
        .select(explode_rows(versions))
        .filter(change.isNotNull())
    )

    count = F.count_if(change <= 0)
    priority_aggs = {"stt_count": count}
    recency_aggs = {"stt_count": count + F.sum(change)}
    amount_delta = F.when(change > 0, amount).when(change < 0, -amount)
    for side, side_filter in {"debit": is_debit(), "credit": is_credit()}.items():
        total = exact_sum(amount, side_filter & (change <= 0))
        priority_aggs[side] = truncate_amount(total)
        recency_aggs[side] = truncate_amount(
            total + exact_sum(amount_delta, side_filter)
        )

    policies = {"priority": priority_aggs, "recency": recency_aggs}
    agg_exprs = (
        aggs[m].alias(f"{p}_{m}")
        for p, aggs in policies.items()
        for m in SUMMARY_METRICS
    )
    summary_df = (
        entries_df.select("version.*", change).groupBy(*SUMMARY_KEYS).agg(*agg_exprs)
    )
    priority_metrics, recency_metrics = (
        F.array(*(f"{policy}_{m}" for m in SUMMARY_METRICS)) for policy in policies
    )
    return summary_df.filter(priority_metrics != recency_metrics)


def _deduplicate_by_policy(cleaned_df: DataFrame) -> DataFrame:
    """Return each receipt's billed values under both policies, as `priority` and `recency` structs.

    Both policies rank a feed's lines identically unless they have a time of day, so they can share
    a small candidate set. A date-only line is then shuffled once instead of once per policy.
    """
    orderings = {
        "priority": priority_order("line_id"),
        "recency": recency_order("line_id"),
    }
    feed = F.col("feed")
    is_unknown_feed = feed.isNull() | ~feed.isin(*FEEDS)
    has_time = F.col("billed_at") != F.col("date").cast("timestamp_ntz")

    # Take each feed's latest line. If it has a time, `latest_by_time` is at least as recent.
    feed_order_cols = [name for name in orderings["priority"] if name != "feed"]
    latest_per_feed = [
        max_row_by(feed_order_cols, where=feed == n).withField("feed", F.lit(n))
        for n in FEEDS
    ]
    latest_per_feed.append(max_row_by(orderings["priority"], where=is_unknown_feed))
    candidates = [
        row.withField("billed_at", row["date"].cast("timestamp_ntz"))
        for row in latest_per_feed
    ]

    non_date_cols = [name for name in RECEIPT_VALUES if name != "date"]
    latest_by_time = max_row_by(
        orderings["recency"], non_date_cols, where=has_time | is_unknown_feed
    )
    candidates.append(
        latest_by_time.withField("date", latest_by_time["billed_at"].cast("date"))
    )

    def select_top_version(order_cols: Sequence[str]) -> Column:
        return F.greatest(
            *(
                _select_struct_fields(row, [*order_cols, *RECEIPT_VALUES])
                for row in candidates
            )
        )

    deduped_df = cleaned_df.groupBy("stt").agg(
        *(select_top_version(cols).alias(p) for p, cols in orderings.items())
    )
    return deduped_df.select(
        *(_select_struct_fields(F.col(p), RECEIPT_VALUES).alias(p) for p in orderings)
    )


def _select_struct_fields(row: Column, fields: Sequence[str]) -> Column:
    return F.struct(*(row[name].alias(name) for name in dict.fromkeys(fields)))


def _fields_match(fields: tuple[str, ...]) -> Column:
    base, override = (
        F.struct(*(f"{feed}.{name}" for name in fields))
        for feed in ("base", "override")
    )
    return base == override
