"""Test the pairing and grouping operators against brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from fieldatlas.operators.cooccurrence import fields_used_together
from fieldatlas.operators.equivalence import match_equivalent_fields
from fieldatlas.operators.graph import components
from fieldatlas.operators.similarity import find_near_duplicate_explores
from tests.builders import make_event, make_df, stored
from tests.comparing import collect_tuples


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_near_duplicates_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    base_field_sets = [rng.sample(range(60), size) for size in (1, 4, 5, 9, 10, 20, 40)]
    explores = {}
    for i in range(80):
        names = {
            str(name) for name in rng.choice(base_field_sets) if rng.random() < 0.9
        }
        explores[f"e{i:02}"] = names | {"everywhere"}
    rows = [
        stored("m", explore, name)
        for explore, names in explores.items()
        for name in names
    ]
    overlaps = (
        (a, b, len(explores[a] & explores[b]), len(explores[a] | explores[b]))
        for a, b in itertools.combinations(explores, 2)
    )
    expected = [
        (a, b, n, n / n_union)
        for a, b, n, n_union in overlaps
        if n / n_union >= threshold
    ]

    pairs_df = find_near_duplicate_explores(
        make_df(spark, "stored_fields", rows + rows[::5]), threshold
    )
    assert (
        collect_tuples(pairs_df, "explore_a", "explore_b", "n_shared", "similarity")
        == expected
    )


@pytest.mark.parametrize("short_basket", [0, 6, 128])
def test_cooccurrence_counts_are_independent_of_basket_size_threshold(
    spark, short_basket
):
    rng = random.Random(5)
    names = [f"v.f{n}" for n in range(30)]
    weights = [1 / (n + 1) for n in range(30)]
    basket_sizes = (0, 2, 4, 4, 6, 14)
    baskets = [
        rng.choices(names, weights, k=rng.choice(basket_sizes)) for _ in range(250)
    ]
    baskets += baskets[:40]
    counts = Counter(
        p for basket in baskets for p in itertools.combinations(sorted(set(basket)), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 10)

    events = [make_event(i, [*basket, None]) for i, basket in enumerate(baskets)]
    events_df = make_df(spark, "usage_events", events + events[::9])
    pairs_df = fields_used_together(events_df, 10, short_basket)
    assert collect_tuples(pairs_df, "field_a", "field_b", "n_queries") == expected


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    names = [f"v.f{i:05}" for i in range(60_000)]
    pair_events = [make_event(i, names[i : i + 2]) for i in range(0, len(names), 2)]
    pairs_df = fields_used_together(
        make_df(spark, "usage_events", [*pair_events, make_event(-1, names)]), 2
    )
    assert collect_tuples(pairs_df.groupBy("n_queries").count()) == [
        (2, len(pair_events))
    ]


def make_field_definition(project, name, sql, **columns):
    source_columns = {
        "project_name": project,
        "source_file_path": f"{project}/views/x.view",
    }
    return stored("m", "e", name, sql=sql, **source_columns, **columns)


def test_matches_all_known_synonyms_without_false_positives(spark):
    email_metadata = {"label_short": "E-mail", "description": "Where we write to."}
    synonyms = [
        make_field_definition(
            "shop", "users.email", "${TABLE}.email", **email_metadata
        ),
        make_field_definition(
            "crm", "users.mail_address", "${TABLE}.mail", **email_metadata
        ),
        make_field_definition("shop", "customer.born", "${TABLE}.dob"),
        make_field_definition("crm", "customers.birthday", "${TABLE}.dob"),
        make_field_definition("shop", "addresses.zip_code", None),
        make_field_definition("crm", "address.codeZip", "${TABLE}.zip"),
        make_field_definition("shop", "company.size", "${TABLE}.staff", times_used=99),
        make_field_definition("shop", "company.size", "${TABLE}.heads"),
        make_field_definition("crm", "companies.headcount", "${TABLE}.heads"),
    ]
    hard_negatives = [
        make_field_definition("shop", "stats.orders_per_user", None),
        make_field_definition("crm", "stats.user_per_orders", None),
        make_field_definition("shop", "trips.from_to", "${a} || ${b}"),
        make_field_definition("crm", "trips.to_from", "${b} || ${a}"),
        make_field_definition(
            "shop", "items.weight", "${TABLE}.kg", label_short="Size"
        ),
        make_field_definition(
            "crm", "items.volume", "${TABLE}.litres", label_short="Size"
        ),
        make_field_definition(
            "crm", "stores.contact", "${TABLE}.email", **email_metadata
        ),
    ]
    matches = match_equivalent_fields(
        make_df(spark, "stored_fields", synonyms + hard_negatives)
    )
    expected = sorted({(row["field_name"], 2) for row in synonyms})
    assert collect_tuples(matches, "field_name", "group_size") == expected


def test_most_used_equivalent_field_is_canonical(spark):
    revenue_metadata = {"label": "Earned", "description": "After discounts"}
    rows = [
        make_field_definition(
            "shop", "shop_orders.net_total", "${TABLE}.net", times_used=9
        ),
        make_field_definition(
            "shop", "billed.net_total", None, original_view="shop_orders", times_used=1
        ),
        make_field_definition("crm", "crm_orders.totalNet", None, **revenue_metadata),
        make_field_definition("erp", "orders.revenue", " ${TABLE}.net"),
        make_field_definition(
            "web", "web_orders.income", "${TABLE}.amount - 1", **revenue_metadata
        ),
        make_field_definition("web", "web_refunds.net_total", "${TABLE}.net"),
        make_field_definition(
            "erp", "orders.net_total", "${TABLE}.net", field_type="number"
        ),
        make_field_definition("erp", "orders.tax", "${TABLE}.tax"),
        make_field_definition("erp", "orders.vat", "${TABLE}.tax"),
    ]
    matches = match_equivalent_fields(make_df(spark, "stored_fields", rows))
    assert collect_tuples(
        matches, "field_name", "times_used", "canonical_field", "evidence"
    ) == [
        ("crm_orders.totalNet", 0, "shop_orders.net_total", "name"),
        ("orders.revenue", 0, "shop_orders.net_total", "sql"),
        ("shop_orders.net_total", 10, "shop_orders.net_total", "canonical"),
        ("web_orders.income", 0, "shop_orders.net_total", "indirect"),
    ]


def test_duplicate_and_unmatched_definitions_add_no_edges_to_component_search(
    spark, monkeypatch
):
    edge_counts = []

    def components_spy(edges):
        edge_counts.append(edges.filter("source <> target").distinct().count())
        return components(edges)

    monkeypatch.setattr("fieldatlas.operators.equivalence.components", components_spy)
    duplicates = [
        make_field_definition(f"p{n}", f"users.mail{n % 2}", "${TABLE}.mail")
        for n in range(100)
    ]
    unmatched = [
        make_field_definition("shop", f"users.own_{n}", f"${{TABLE}}.c{n}")
        for n in range(100)
    ]
    matches = match_equivalent_fields(
        make_df(spark, "stored_fields", duplicates + unmatched)
    )
    assert collect_tuples(matches, "group_size", "n_projects") == [(100, 100)] * 100
    assert edge_counts == [2]
