"""Tests for detecting products that match a search term but were never returned for it."""

import itertools

from shelfspark.operators import missed_matches as missed
from shelfspark.operators.catalog import build_term_map
from shelfspark.operators.matching import keep_matches
from shelfspark.operators.missed_matches import fitting_terms, missed_matches
from shelfspark.scratch import materialize_as_table
from tests.builders import catalog, day, make_df, hit, hits, values


def test_product_is_missed_only_in_stores_where_term_never_returned_it(spark):
    tea_fields = {"search_term": "tea", "description": "Milk Tea"}
    raw_df = hits(
        spark,
        hit(**tea_fields),
        hit(**tea_fields, snapshot_date=day(3)),
        hit(search_term=None, description="Buttermilk Tea", snapshot_date=day(3)),
        hit(search_term="tea", description="Plain Tea", snapshot_date=day(9)),
        hit(**tea_fields, location_id="008"),
        hit(search_term=" MILK", description="Soap", location_id="008"),
        hit(**tea_fields, location_id="009"),
        hit(product_id=None, location_id="009"),
    )
    result_df = missed_matches(
        raw_df, build_term_map(catalog(spark, {"milk": {}, "tea": {}}))
    )
    assert values(result_df, *result_df.columns) == [
        ("007", "milk", "001", 2, day(3), "Buttermilk Tea", False),
        ("009", "milk", "001", 1, day(1), "Milk Tea", True),
    ]


def test_handles_duplicate_hits_and_null_dates_stores_and_descriptions(spark):
    tea_fields = {"search_term": "tea", "description": "Milk Tea"}
    raw_df = hits(
        spark,
        *[hit(**tea_fields), hit(**tea_fields, snapshot_date=None)] * 2,
        hit(search_term="chai", description="Chai", snapshot_date=None),
        hit(search_term="chai", description=None),
        hit(**tea_fields, product_id="002", snapshot_date=None),
        hit(**tea_fields, product_id="003"),
        hit(search_term=None, description=None, product_id="003", snapshot_date=day(2)),
        hit(location_id=None),
    )
    term_map = build_term_map(
        catalog(spark, {"milk": {"strategy": "none_of", "none_of": ["soap"]}})
    )
    result_df = missed_matches(raw_df, term_map)
    assert values(result_df, *result_df.columns) == [
        (None, "milk", "001", 1, day(1), "Acme Milk", False),
        ("007", "milk", "001", 2, day(1), "Milk Tea", False),
        ("007", "milk", "002", 1, None, None, False),
        ("007", "milk", "003", 2, day(2), None, False),
    ]
    assert missed_matches(hits(spark), term_map).isEmpty()


def test_daily_hits_are_aggregated_to_one_row_before_shuffle(
    spark, monkeypatch, as_if_large
):
    def materialize_spy(df):
        row_counts.append(df.count())
        return materialize_as_table(df)

    row_counts = []
    monkeypatch.setattr(missed, "materialize_as_table", materialize_spy)
    raw_df = hits(
        spark, *(hit(search_term="tea", snapshot_date=day(n)) for n in range(1, 21))
    )
    result_df = missed_matches(raw_df, build_term_map(catalog(spark, {"milk": {}})))
    assert values(result_df, "days_seen", "last_seen") == [(20, day(20))]
    assert row_counts == [1]


def test_matching_uses_all_shuffle_partitions_for_small_input(spark, monkeypatch):
    def fitting_terms_spy(texts, term_map):
        partition_counts.append(texts.rdd.getNumPartitions())
        return fitting_terms(texts, term_map)

    partition_counts = []
    monkeypatch.setattr(missed, "fitting_terms", fitting_terms_spy)
    missed_matches(hits(spark, hit()), build_term_map(catalog(spark, {"milk": {}})))
    assert partition_counts == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_indexed_term_lookup_matches_brute_force(spark):
    rules = {
        "2% milk": {},
        "&": {},
        "drink": {
            "strategy": "any_of",
            "any_of": ["oat milk", "a"],
            "strip_tokens": ["raw"],
        },
        "latte": {"strategy": "require_all_of", "require_all_of": ["t m", "lk"]},
        "soy": {
            "strategy": "require_any_of",
            "require_any_of": ["soymilk"],
            "none_of": ["12"],
        },
        "other": {"strategy": "none_of", "none_of": ["milk"]},
    }
    descriptions = [
        None,
        "",
        "Goat RAW milk",
        "Soymilk 12",
        "Unsoymilked",
        "É",
        "hot milk 2",
    ]
    texts = list(
        itertools.product(descriptions, [None, "Non-Dairy Case", "dairy", ", "])
    )
    candidates = [(*text, term) for text in texts for term in rules]
    candidates = make_df(
        spark, "description string, categories string, search_term string", candidates
    )
    for category in ("Dairy c", "&"):
        term_map = build_term_map(catalog(spark, rules, category))
        result_df = fitting_terms(
            candidates.select("description", "categories").distinct(), term_map
        )
        expected = values(keep_matches(candidates, term_map), *result_df.columns)
        assert values(result_df, *result_df.columns) == expected and len(expected) > 10
