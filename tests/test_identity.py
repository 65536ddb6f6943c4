"""Tests for customer identity resolution. All names and contact details are synthetic."""

from pyspark.sql import functions as F

from tallystar.customers import matching, queries
from tallystar.sources import sales
from tallystar.sources.catalog import open_sources
from tests.compare import assert_same_rows, sql_rows
from tests.datasets import film_stores, rows


def test_transitive_links_and_shared_phones_form_connected_components(
    no_broadcasts, spark, source_dir
):
    chained_accounts = [
        (n, f"p{n // 2}@shop.example", f"9991{(n + 1) // 2:04d}") for n in range(1, 61)
    ]
    shared_phone_accounts = [(n, "n/a", "(999) 000-0000") for n in range(1, 301)]
    data_dir = source_dir(
        {
            "film_customer": rows(
                "customer_id email phone", *chained_accounts, (-5, "n/a", "0")
            ),
            "music_customers": rows(
                "customer_id email phone",
                *shared_phone_accounts,
                (-9, " P30@SHOP.EXAMPLE", "0"),
            ),
        }
    )
    groups = queries.customer_identity_groups(spark, data_dir)
    assert_same_rows(
        groups.groupBy("group_channel", "group_customer_id", "group_size")
        .count()
        .collect(),
        [("film", 1, 61, 61), ("film", -5, 1, 1), ("music", 1, 300, 300)],
    )


def test_accounts_match_across_spellings_but_not_across_countries(spark, source_dir):
    film = rows(
        "customer_id address_id first_name last_name email",
        (1, 1, "Søren", "D'Ávila", None),
        (2, 2, "Marta", "Lindqvist", None),
        (3, 2, "Marta", "Lindqvist", None),
        (4, 2, "Martha", "Lindqvist", None),
        (5, 1, "Ida", "Berg", "ida@shop.example"),
        (6, 1, "Noor", None, None),
    )
    music = rows(
        "customer_id country first_name last_name email",
        (11, "U.S.A.", "SOREN", "Davila", None),
        (12, " veldrnuia", "Marta", "Lindqvist", None),
        (13, "Veldrunia", "Martah", "Lindqvist", None),
        (14, "USA", "Marta", "Lindqvist", None),
        (15, "USA", "Ida", "Berg", "IDA@shop.example"),
        (16, "USA", "Noor", None, None),
        (17, None, "Soren", "Davila", None),
        (18, "VELDRUNIA", "Martha", "Lindqivst", None),
    )
    tables = film_stores("United States", "Veldrunia")
    data_dir = source_dir(tables | {"film_customer": film, "music_customers": music})
    matches = queries.fuzzy_customer_matching(spark, data_dir).drop(
        "music_name", "film_name"
    )
    assert_same_rows(
        matches.collect(),
        [
            (11, 1, "usa", 0, 1, None),
            (12, None, "veldrunia", 0, 2, 12),
            *((None, candidate, "veldrunia", 0, 2, 12) for candidate in (2, 3)),
            (13, None, "veldrunia", 1, 3, 13),
            *((None, candidate, "veldrunia", 1, 3, 13) for candidate in (2, 3, 4)),
            (18, 4, "veldrunia", 1, 1, None),
        ],
    )


def test_shared_placeholder_name_returns_one_row_per_account(spark, source_dir):
    film = [(n, 1, "Walk", "In") for n in range(2000)]
    music = [(n, "A", "Walk", "In") for n in range(2000)]
    data_dir = source_dir(
        film_stores("A")
        | {"film_customer": rows("customer_id address_id first_name last_name", *film)}
        | {"music_customers": rows("customer_id country first_name last_name", *music)}
    )
    matches = queries.fuzzy_customer_matching(spark, data_dir)
    assert_same_rows(
        matches.select(
            "music_customer_id", "film_customer_id", "candidates", "tie_id"
        ).collect(),
        [(*ids, 2000, 0) for n in range(2000) for ids in [(n, None), (None, n)]],
    )


def test_name_matching_precision_and_recall_with_masked_contacts(
    spark, larger_sample_dir
):
    sources = open_sources(spark, larger_sample_dir)
    masked_accounts = sales.accounts(sources).withColumns(
        {"email": F.lit(""), "phone": F.lit("")}
    )
    matches = matching.match_by_name(
        masked_accounts, sales.homes(sources), sources["film_country"]
    )
    predicted = dict(
        matches.select("music_customer_id", "film_customer_id").dropna().collect()
    )

    groups = sql_rows(larger_sample_dir, "FROM ${customer_identity_groups}")
    group_by_account = {row[:2]: row[2:4] for row in groups}
    linked_ids = [row[1] for row in groups if (row[0], row[2]) == ("music", "film")]
    is_correct = [
        group_by_account["film", predicted[n]] == group_by_account["music", n]
        for n in linked_ids
        if n in predicted
    ]
    assert sum(is_correct) / len(is_correct) > 0.99
    assert sum(is_correct) / len(linked_ids) > 0.85

    # Drop half of the film accounts. Any match for their owners' music accounts is a false positive.
    account_subset = masked_accounts.filter("channel = 'music' OR customer_id % 2 = 0")
    matches = matching.match_by_name(
        account_subset, sales.homes(sources), sources["film_country"]
    )
    predicted = dict(
        matches.select("music_customer_id", "film_customer_id").dropna().collect()
    )
    is_correct = [
        group_by_account["film", predicted[n]] == group_by_account["music", n]
        for n in linked_ids
        if n in predicted
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
