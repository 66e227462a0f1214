"""Detect related client accounts, and receipts whose type is atypical for their client."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import is_credit, is_debit
from tallyline.operators.components import connected_components
from tallyline.operators.joins import look_up
from tallyline.operators.merging import pair_feeds
from tallyline.schema import CREDIT, DEBIT, RECEIPT_FIELDS
from tallyline.storage import materialize


def find_client_code_variants(receipts: DataFrame) -> DataFrame:
    """Find client codes that match after normalizing to uppercase ASCII letters and digits.

    `main_code` is the most frequent variant in each group.
    """
    receipt_count = F.col("stt_count")
    codes = materialize(
        receipts.groupBy("client_code")
        .agg(F.count("*").alias("stt_count"))
        .withColumn(
            "plain_code", F.upper(F.regexp_replace("client_code", "[^A-Za-z0-9]", ""))
        )
    )
    accounts = codes.groupBy("plain_code").agg(
        F.min(F.struct(-receipt_count, "client_code"))["client_code"].alias(
            "main_code"
        ),
        F.count_if(F.col("plain_code") != "").alias("n_spellings"),
    )
    variants = look_up(codes, accounts.filter("n_spellings > 1"), ["plain_code"])
    return variants.select("client_code", "plain_code", "main_code", "stt_count")


def find_receipts_with_atypical_type(
    receipts: DataFrame, min_receipts: int, min_share: float
) -> DataFrame:
    """Find receipts whose type differs from that of at least `min_share` of the client's receipts."""
    share = Fraction(str(min_share))
    n_debit = F.count_if(is_debit())
    n_credit = F.count_if(is_credit())
    n_total = F.count("*")
    n_dominant = F.greatest(n_debit, n_credit)
    has_dominant_type = (n_total >= min_receipts) & (
        n_dominant * share.denominator >= n_total * share.numerator
    )
    clients = receipts.groupBy("client_code").agg(
        F.when(n_debit >= n_credit, DEBIT).otherwise(CREDIT).alias("usual_type"),
        (n_dominant / n_total).alias("usual_share"),
        (has_dominant_type & (n_dominant < n_total)).alias("has_exceptions"),
    )
    clients = materialize(clients.filter("has_exceptions"))
    return (
        look_up(receipts, clients, ["client_code"])
        .filter(F.col("client_type") != F.col("usual_type"))
        .select(*RECEIPT_FIELDS, "usual_type", "usual_share")
    )


def group_linked_accounts(staged: DataFrame) -> DataFrame:
    """Find connected components of clients, linked by overrides that moved receipts between them."""
    source = F.col("base.client_code")
    target = F.col("override.client_code")
    reassigned = pair_feeds(staged).filter(source != target)
    edges = materialize(
        reassigned.groupBy(source.alias("node"), target.alias("target")).count()
    )

    outgoing_counts = edges.groupBy("node").agg(F.sum("count").alias("moved_out"))
    components = connected_components(edges, "node", "target")
    component_stats = materialize(
        components.join(outgoing_counts, "node", "left")
        .groupBy("root")
        .agg(
            F.count("*").alias("group_size"), F.sum("moved_out").alias("moved_receipts")
        )
    )
    return look_up(components, component_stats, ["root"]).withColumnsRenamed(
        {"node": "client_code", "root": "group_code"}
    )
