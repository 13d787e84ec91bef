"""Graph analyses: consignment reallocation chains and connected components of linked accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull

from pickpace.functions.fulfilment import is_fraud_cleared, is_original_order
from pickpace.functions.times import minutes_between
from pickpace.operators.graphs import connected_components, trace_roots
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.operators.versions import get_latest_live
from pickpace.sources.extract import Extract
from pickpace.sources.workspace import materialize


def reallocation_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each replacement consignment to its root, with the number of reallocations and the minutes lost."""
    return build_reallocation_chains(Extract.open(spark, folder))


def fraud_linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts connected through shared delivery addresses, to find orders linked to known fraud."""
    return build_fraud_linked_accounts(Extract.open(spark, folder))


def build_reallocation_chains(extract: Extract) -> DataFrame:
    """Return one row per consignment that references a predecessor. Chains that reach a cycle have a null root."""
    consignments = get_latest_live(
        extract.consignments, "con_pk", "p_replaces", "sent_ts"
    )
    return trace_roots(
        consignments.toDF("node", "parent", "sent_ts"), "sent_ts"
    ).select(
        col("node").alias("con_pk"),
        col("root").alias("root_pk"),
        col("hops").cast("int"),
        minutes_between("root_value", "value").alias("minutes_lost"),
        isnull("root").alias("cyclic"),
    )


def build_fraud_linked_accounts(extract: Extract) -> DataFrame:
    """Return one row per account with its group's account, order and fraud counts. Guest orders are excluded."""
    orders = get_latest_live(
        extract.orders, "ord_pk", "p_user", "p_fraudulent", "p_originalversion"
    )
    orders = orders.filter(isnotnull("p_user") & is_original_order())
    components = connected_components(
        _build_shared_address_edges(extract, orders)
    ).toDF("p_user", "component")
    accounts = (
        orders.groupBy("p_user")
        .agg(count("*").alias("orders"), count_if(~is_fraud_cleared()).alias("frauds"))
        .join(components, "p_user", "left")
        .withColumn("component", coalesce("component", "p_user"))
    )
    accounts = materialize(accounts, "accounts")
    groups = accounts.groupBy("component").agg(
        F.min("p_user").alias("group_id"),
        count("*").alias("group_accounts"),
        F.sum("orders").alias("group_orders"),
        F.sum("frauds").alias("group_fraud_orders"),
    )
    return accounts.join(
        prepare_for_skew_join(groups, "component"), "component"
    ).select("p_user", *groups.columns[1:])


def _build_shared_address_edges(extract: Extract, orders: DataFrame) -> DataFrame:
    """Link each user of a shared address to its minimum user ID, giving one edge per user instead of all pairs."""
    address_users = (
        get_latest_live(extract.consignments, "con_pk", "ord_pk", "p_shippingaddress")
        .filter("p_shippingaddress IS NOT NULL")
        .join(prepare_for_skew_join(orders, "ord_pk"), "ord_pk")
        .select("p_shippingaddress", "p_user")
        .distinct()
    )
    address_users = materialize(address_users, "address-uses")
    shared_addresses = address_users.groupBy("p_shippingaddress").agg(
        F.min("p_user").alias("lowest"), count("*").alias("users")
    )
    shared_addresses = prepare_for_skew_join(
        shared_addresses.filter("users > 1"), "p_shippingaddress"
    )
    return address_users.join(shared_addresses, "p_shippingaddress").select(
        "p_user", "lowest"
    )
