"""Identity resolution across source systems, based on shared emails and phone numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.text import email_key, phone_key
from tallystar.operators.components import connected_components
from tallystar.operators.lookup import Lookup
from tallystar.sources.sales import CUSTOMER_KEYS
from tallystar.storage.scratch import materialize


def with_contact_keys(accounts: DataFrame) -> DataFrame:
    """Return each account's key and ``contacts``, an array of its valid email and phone keys.

    Email keys contain an ``@`` and phone keys only digits, so the two cannot collide.
    """
    contact_keys = F.array(email_key(F.col("email")), phone_key(F.col("phone")))
    return accounts.select(
        *CUSTOMER_KEYS, F.array_compact(contact_keys).alias("contacts")
    )


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Assign the same ``person`` id to all accounts transitively linked by shared contacts.

    Accounts sharing a contact are linked to one representative rather than pairwise, so a hot key
    such as a switchboard number adds only one edge per account. Ids are not stable across runs.
    """
    nodes = materialize(
        with_contact_keys(accounts).withColumn("node", F.monotonically_increasing_id())
    )
    node_contacts = nodes.select("node", F.explode("contacts").alias("contact"))
    shared_contacts = (
        node_contacts.groupBy("contact")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
        .drop("holders")
    )
    edges = Lookup(shared_contacts, ["contact"], sized_by=[nodes]).join_to(
        node_contacts
    )
    labeled_nodes = connected_components(edges).join_to(nodes, "left")
    return labeled_nodes.select(
        *CUSTOMER_KEYS, F.coalesce("component", "node").alias("person")
    )


def build_identity_groups(accounts: DataFrame) -> DataFrame:
    """Return each account with its identity group's size and lowest (channel, id) key."""
    identities = materialize(resolve_identities(accounts))
    groups = (
        identities.groupBy("person")
        .agg(
            F.min(F.struct(*CUSTOMER_KEYS)).alias("first"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    return (
        Lookup(groups, ["person"], sized_by=[identities])
        .join_to(identities, "left")
        .select(
            *CUSTOMER_KEYS,
            F.coalesce("first.channel", "channel").alias("group_channel"),
            F.coalesce("first.customer_id", "customer_id").alias("group_customer_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def count_people_by_country(accounts: DataFrame, buyers: DataFrame) -> DataFrame:
    """Count buyer ``accounts`` and distinct ``people`` per home country.

    Each person is counted in the country of their buyer account with the lowest key. Accounts
    may be linked through other accounts that have no purchases.
    """
    # Pre-aggregate to one row per person and country, however many accounts the person has.
    person_countries = (
        buyers.join(resolve_identities(accounts), CUSTOMER_KEYS)
        .groupBy("person", "country")
        .agg(
            F.count("*").alias("accounts"),
            F.min(F.struct(*CUSTOMER_KEYS)).alias("first"),
        )
    )
    is_primary_country = (
        F.row_number().over(Window.partitionBy("person").orderBy("first")) == 1
    )
    return (
        person_countries.withColumn("is_home", is_primary_country)
        .groupBy("country")
        .agg(F.sum("accounts").alias("accounts"), F.count_if("is_home").alias("people"))
    )
