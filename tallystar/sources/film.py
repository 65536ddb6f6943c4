"""Film rental source adapter. Sales are payments, with countries resolved through several joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.lookup import Lookup
from tallystar.sources.catalog import Sources

CHANNEL = "film"


def transactions(sources: Sources) -> DataFrame:
    """Return all payments, attributed to the country of the processing staff member's store."""
    return attribute_by_staff_country(sources["film_payment"], staff_countries(sources))


def transactions_by_stock(sources: Sources) -> DataFrame:
    """Return all payments, attributed to the country of the store that owns the rented item."""
    joined_df = inventory_countries(sources).join_to(sources["film_payment"], "left")
    broken_link = F.when(F.col("located").isNull(), "no_stock_country")
    return _as_transactions(joined_df.withColumn("broken_link", broken_link))


def attribute_by_staff_country(payments: DataFrame, staff: Lookup) -> DataFrame:
    """Convert batch or streaming payments to transactions; ``staff`` is :func:`staff_countries`."""
    broken_link = F.when(F.col("employed").isNull(), "no_staff").when(
        F.col("located").isNull(), "no_store_country"
    )
    return _as_transactions(
        staff.join_to(payments, "left").withColumn("broken_link", broken_link)
    )


def purchases(sources: Sources) -> DataFrame:
    """Return each payment's customer, date and amount, regardless of staff or rental."""
    return sources["film_payment"].select(
        F.lit(CHANNEL).alias("channel"),
        "customer_id",
        F.col("payment_date").cast("date").alias("sale_date"),
        "amount",
    )


def customer_countries(sources: Sources) -> DataFrame:
    """Return the home ``country`` of each customer whose address resolves to one."""
    country = sources["film_country"]
    city = sources["film_city"]
    city_countries = city.join(country, "country_id").select("city_id", "country")
    cities = Lookup(city_countries, ["city_id"], sized_by=[city, country])
    addresses = _extend_country_lookup(
        cities, sources["film_address"], "address_id", country
    )
    return addresses.join_to(
        sources["film_customer"].select("customer_id", "address_id")
    ).select(F.lit(CHANNEL).alias("channel"), "customer_id", "country")


def staff_countries(sources: Sources) -> Lookup:
    """Build a lookup from every ``staff_id`` to its store's ``country``, flagged ``employed``.

    ``located`` distinguishes a matched country with a null name from an unmatched one.
    """
    country = sources["film_country"]
    staff = _extend_country_lookup(
        _store_countries(sources), sources["film_staff"], "staff_id", country, "left"
    )
    return Lookup(
        staff.table.withColumn("employed", F.lit(True)), staff.keys, staff.sized_by
    )


def inventory_countries(sources: Sources) -> Lookup:
    """Map each resolvable ``rental_id`` to its inventory ``country``, flagged ``located``."""
    country = sources["film_country"]
    inventory = _extend_country_lookup(
        _store_countries(sources), sources["film_inventory"], "inventory_id", country
    )
    return _extend_country_lookup(
        inventory, sources["film_rental"], "rental_id", country
    )


def _store_countries(sources: Sources) -> Lookup:
    # Join from the stores first to filter the address table, which grows with the customer count.
    store = sources["film_store"]
    country = sources["film_country"]
    joined_df = (
        store.join(sources["film_address"], "address_id")
        .join(sources["film_city"], "city_id")
        .join(country, "country_id")
        .select("store_id", "country", F.lit(True).alias("located"))
    )
    return Lookup(joined_df, ["store_id"], sized_by=[store, country])


def _extend_country_lookup(
    parent: Lookup,
    child: DataFrame,
    child_key: str,
    country: DataFrame,
    how: str = "inner",
) -> Lookup:
    """Re-key a country lookup by a child table's key, so payments need only one join."""
    key_mapping_df = child.select(child_key, *parent.keys)
    joined_df = parent.join_to(key_mapping_df, how).drop(*parent.keys)
    return Lookup(joined_df, [child_key], sized_by=[child, country])


def _as_transactions(payments: DataFrame) -> DataFrame:
    return payments.withColumns(
        {
            "channel": F.lit(CHANNEL),
            "source_id": F.col("payment_id"),
            "sale_date": F.col("payment_date").cast("date"),
            "units": F.lit(1).cast("long"),
        }
    )
