"""Fuzzy name matching of music and film accounts that share no email or phone number."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.customers.identity import with_contact_keys
from tallystar.functions.text import name_key
from tallystar.operators.lookup import Lookup
from tallystar.operators.similarity import join_within_one_edit
from tallystar.quality.countries import resolve_country_keys
from tallystar.sources import film, music
from tallystar.sources.sales import CUSTOMER_KEYS
from tallystar.storage.scratch import materialize


def match_by_name(
    accounts: DataFrame, customer_countries: DataFrame, known_countries: DataFrame
) -> DataFrame:
    """Propose a film account for each music account that has no contact match in film.

    Countries must match after resolving case, aliases and misspellings. Full names must be
    within one edit of each other, ignoring case, accents and punctuation. Accounts missing a
    first name, last name or country cannot be matched reliably and are excluded.

    ``candidates`` counts the best-matching film accounts. If there are several, the match is
    ambiguous: the row has a ``tie_id`` instead of a ``film_customer_id``, and each candidate gets
    its own row with that ``tie_id`` and a null ``music_customer_id``. Music accounts with the
    same name and country share a ``tie_id``, so their candidates are listed once.
    """
    profiles = materialize(
        _build_match_profiles(accounts, customer_countries, known_countries)
    )
    unlinked_music = materialize(
        profiles.filter(F.col("channel") == music.CHANNEL)
        .join(_get_linked_music_accounts(accounts), "customer_id", "left_anti")
        .select("customer_id", "country_key", F.col("name").alias("music_name"))
    )

    # Deduplicate names on both sides so that placeholder names cannot cause join fan-out.
    film_accounts = profiles.filter(F.col("channel") == film.CHANNEL).select(
        "customer_id", "country_key", F.col("name").alias("film_name")
    )
    music_keys = ["country_key", "music_name"]
    film_keys = ["country_key", "film_name"]
    film_names = materialize(
        film_accounts.groupBy(film_keys).agg(
            F.min("customer_id").alias("first_id"), F.count("*").alias("namesakes")
        )
    )
    music_names = materialize(
        unlinked_music.groupBy(music_keys).agg(F.min("customer_id").alias("tie_id"))
    )
    candidate_pairs = join_within_one_edit(
        music_names, "music_name", film_names, "film_name", ["country_key"]
    )
    distance_window = Window.partitionBy(music_keys).orderBy("slips")
    best_matches = materialize(
        candidate_pairs.withColumn(
            "candidates", F.sum("namesakes").over(distance_window)
        )
        .withColumn("fit", F.rank().over(distance_window))
        .withColumn(
            "place", F.row_number().over(distance_window.orderBy("slips", "first_id"))
        )
        .filter(F.col("fit") == 1)
    )

    is_tie = F.col("candidates") > 1
    detail_cols = [
        *music_keys,
        "film_name",
        F.col("slips").alias("name_slips"),
        "candidates",
    ]
    detail_cols.append(F.when(is_tie, F.col("tie_id")).alias("tie_id"))
    proposed_matches = Lookup(
        best_matches.filter(F.col("place") == 1), music_keys
    ).join_to(unlinked_music)
    tied_candidates = film_accounts.join(best_matches.filter(is_tie), film_keys)
    return proposed_matches.select(
        F.col("customer_id").alias("music_customer_id"),
        F.when(~is_tie, F.col("first_id")).alias("film_customer_id"),
        *detail_cols,
    ).union(tied_candidates.select(F.lit(None), "customer_id", *detail_cols))


def _build_match_profiles(
    accounts: DataFrame, customer_countries: DataFrame, known_countries: DataFrame
) -> DataFrame:
    """Return the accounts eligible for matching, with normalized ``name`` and ``country_key``."""
    customer_countries = materialize(customer_countries)
    country_lookup = Lookup(
        resolve_country_keys(customer_countries, known_countries), ["country"]
    ).materialized()
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    return (
        accounts.withColumns(
            {col_name: name_key(col_name) for col_name in ("first_name", "last_name")}
        )
        .filter((first_name != "") & (last_name != ""))
        .join(country_lookup.join_to(customer_countries), CUSTOMER_KEYS)
        .select(
            *CUSTOMER_KEYS,
            "country_key",
            F.concat_ws(" ", first_name, last_name).alias("name"),
        )
    )


def _get_linked_music_accounts(accounts: DataFrame) -> DataFrame:
    # Materialize the contacts so the broadcast decision is based on their actual size.
    contacts = materialize(
        with_contact_keys(accounts).select(
            *CUSTOMER_KEYS, F.explode("contacts").alias("contact")
        )
    )
    film_contacts = (
        contacts.filter(F.col("channel") == film.CHANNEL).select("contact").distinct()
    )
    music_contacts = contacts.filter(F.col("channel") == music.CHANNEL)
    linked_accounts = Lookup(film_contacts, ["contact"]).join_to(
        music_contacts, "left_semi"
    )
    return linked_accounts.select("customer_id")
