"""Test the built-in queries on small inputs against hand-computed results."""

import json
import random

import pytest

from shelfspark.operators.listings import union_retailer_feeds
from shelfspark.plans import all_queries
from tests.builders import (
    at,
    day,
    make_detail_response,
    make_df,
    hit,
    write_input_tables,
    make_scraper_record,
    response,
    values,
)

STORES = [("007", "00123", "Ash"), ("008", "00123", "Ash"), ("009", None, None)]
TRACKED_PRODUCTS = [
    (1, "spec", "milk", None, "Dairy", "FROZEN", True),
    (2, "basket", "milk", "MILK"),
    (3, "basket", "tea", "TEA"),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a query runner that returns sorted rows. Default catalog: milk, tea, oat milk."""

    def run_query(query_name, **tables):
        default_tables = {
            "term_buckets": [(0, "shelf", ["milk", "tea"], ["oat milk"])],
            "bucket_categories": [("shelf", "dairy")],
            "store_locations": STORES,
            "tracked_products": TRACKED_PRODUCTS,
        }
        result_df = all_queries()[query_name](
            spark, write_input_tables(tmp_path, **default_tables | tables)
        )
        return values(result_df, *result_df.columns)

    return run_query


def make_rule(position, term="milk", draft=False, **fields):
    return {"rule_pos": position, "term": term, "draft": draft, **fields}


def on(number, price=2.0, hour=6, **overrides):
    return hit(
        snapshot_date=day(number),
        ingestion_ts=at(number, hour),
        price=price,
        **overrides,
    )


def named(*descriptions, **overrides):
    return [
        hit(description=text, product_id=text, **overrides) for text in descriptions
    ]


def make_review(label_id, description, label, number=1):
    return label_id, " Milk", description, "Dairy", label, at(number)


def test_coverage_counts_whitespace_padded_term_as_never_collected(answer):
    terms = "MILK", "milk", "tea", " oat milk", "jam", " ", None
    hits = [hit(search_term=term) for term in terms]
    assert answer("coverage_summary", search_hits=hits) == [(4, 1, 3, 2, 1, 1)]


def test_ingest_summary_applies_feed_specific_rules_to_each_run(answer):
    matching_product = {
        "categories": ["Dairy"],
        "temperature": {"indicator": "frozen"},
        "snapEligible": True,
    }
    responses = [
        response(1, *["a"] * 26),
        response(2, "b", status=500, location_id="008", search_term=None),
        response(3, "a", run_id=2),
        response(4, run_id=2, status=499, search_term="Milk"),
        response(5, run_id=3),
        response(6, matching_product, *["a"] * 10, feed="spec", run_id=4),
        response(7, matching_product, feed="spec", run_id=5),
        response(8, feed="spec", run_id=5, status=500),
        response(9, "a", feed="basket", run_id=6),
    ]
    assert answer("ingest_summary", search_responses=responses) == [
        (1, "broad", 2, 2, 1, 25, 25, 0, "loaded"),
        (2, "broad", 2, 1, 2, 1, 0, 0, "failed"),
        (3, "broad", 1, 1, 1, 0, 0, 0, "empty"),
        (4, "spec", 1, 1, 1, 10, 1, 9, "loaded"),
        (5, "spec", 2, 1, 1, 1, 0, 0, "failed"),
    ]


def test_audit_summary_caps_sample_size_and_rounds_batch_count_up(answer):
    hits = named(*(f"Milk {n}" for n in range(1001)))
    hits += named(*(f"Tea {n}" for n in range(26)), search_term="tea") * 2
    hits += named("Oat Milk", search_term="Oat Milk")
    assert answer("audit_summary", search_hits=hits) == [
        ("milk", 1001, 1000, 40, 1026, 1),
        ("oat milk", 0, 0, 0, 1026, 1),
        ("tea", 26, 26, 2, 1026, 1),
    ]


def test_feed_union_matches_columns_by_name_and_keeps_duplicates(spark):
    corner_df = make_df(
        spark, "record_id bigint, retailer string", [(1, "corner"), (1, "corner")]
    )
    mart_df = make_df(
        spark, "retailer string, hit_pos int, record_id bigint", [("mart", 3, 2)]
    )
    union_df = union_retailer_feeds(corner_df, mart_df, corner_df.limit(0))
    assert values(union_df, "record_id", "retailer", "hit_pos") == [
        (1, "corner", None),
        (1, "corner", None),
        (2, "mart", 3),
    ]


def test_request_grid_deduplicates_terms_without_normalizing(answer):
    buckets = [(0, "shelf", ["milk", "Milk", None], ["milk", ""])]
    assert answer("request_grid", term_buckets=buckets, store_locations=STORES[:1]) == [
        ("broad", "007", "", 25),
        ("broad", "007", "Milk", 25),
        ("broad", "007", "milk", 25),
        ("spec", "007", "milk", 10),
    ]


def test_request_counts_as_answered_if_any_response_is_valid(answer):
    responses = [
        response(1, status=503),
        response(2, search_term=" MILK", run_id=2),
        response(3, search_term="tea", body="[]"),
        response(4, search_term="jam"),
        response(5, location_id="unlisted"),
    ]
    assert answer(
        "request_completeness", search_responses=responses, store_locations=STORES[:2]
    ) == [
        (day(1), "007", 3, 1, 1, 1),
        (day(1), "008", 3, 0, 0, 3),
    ]


def test_collection_gaps_are_bounded_by_observed_dates(answer):
    hits = [
        on(1),
        on(2),
        on(4, search_term="Milk "),
        on(8),
        on(8),
        on(5, location_id="008"),
    ]
    hits += [on(1, search_term=None), on(9, search_term=None)]
    assert answer("collection_gaps", search_hits=hits) == [
        ("007", "milk", day(3), day(3), 1),
        ("007", "milk", day(5), day(7), 3),
    ]


def test_retry_repeats_separates_exact_duplicates_from_superseded_rows(answer):
    hits = [
        on(1),
        on(1),
        on(1, 0.0, hour=7),
        on(1, product_id=None),
        on(1, None, product_id=None),
    ]
    assert answer("retry_repeats", search_hits=hits) == [
        (day(1), "007", 5, 2, 1, 2, 2, 1)
    ]


def test_unknown_terms_get_suggestion_within_edit_distance_two(answer):
    hits = [on(1, search_term=term) for term in (None, " ", "MILK", "mia", "teapot")]
    hits.append(on(3, search_term=" Mia", location_id="008"))
    assert answer("unknown_terms", search_hits=hits) == [
        ("", 2, 1, day(1), day(1), None, None),
        ("mia", 2, 2, day(1), day(3), "milk", 2),
        ("teapot", 1, 1, day(1), day(1), None, None),
    ]


def test_any_of_strategy_ignores_require_any_of(answer):
    rules = [
        make_rule(0, strategy="any_of", any_of=["cream"], require_any_of=["barley"])
    ]
    assert answer(
        "match_any_of", search_hits=named("Barley", "Cream"), term_rules=rules
    ) == [
        ("milk", "Barley", "any_of", False),
        ("milk", "Cream", "any_of", True),
    ]


def test_veto_impact_counts_total_and_exclusive_rejections(answer):
    rules = [make_rule(0, none_of=["oat", "OAT", "soap", "paint"])]
    hits = named("Goat Milk", "Goat Milk", "Oat Milk Soap", "Oat Bar")
    hits += named("Oat Milk", categories="Pets")
    assert answer("veto_impact", search_hits=hits, term_rules=rules) == [
        ("milk", "oat", 3, 2, 2),
        ("milk", "paint", 0, 0, 0),
        ("milk", "soap", 1, 1, 0),
    ]


def test_latest_valid_draft_replaces_entire_rule(answer):
    rules = [make_rule(0, none_of=["oat"]), make_rule(1, draft=True, none_of=["soap"])]
    rules.append(make_rule(2, draft=True, strategy="fuzzy"))
    hits = (
        named("Milk", "Oat Milk", "Milk Soap")
        + named("Milk Soap", location_id="008") * 2
    )
    assert answer("draft_rule_impact", search_hits=hits, term_rules=rules) == [
        ("milk", "Milk Soap", "Dairy", "lost", 3, 2),
        ("milk", "Oat Milk", "Dairy", "gained", 1, 1),
    ]


def test_substring_only_matches_excludes_rows_with_whole_word_match(answer):
    hits = named("Milkweed Buttermilk", "a milkweed", "Buttermilk Milk")
    assert answer("substring_only_matches", search_hits=hits) == [
        ("milk", "milk", "milkweed", 2, 2, "Milkweed Buttermilk")
    ]


def test_category_rejections_lists_top_five_by_frequency(answer):
    hits = [
        hit(categories=category)
        for category in (None, "", "e", "d", "c", "b", "a", "Dairy")
    ]
    hits += named("Soap", categories="e")
    actual = answer("category_rejections", search_hits=hits)
    expected = [(1, "", 2), (2, "a", 1), (3, "b", 1), (4, "c", 1), (5, "d", 1)]
    assert actual == [
        ("milk", rank, "dairy", category, n, 1) for rank, category, n in expected
    ]


def test_frequent_rejected_words_uses_inclusive_five_percent_threshold(answer):
    hits = named("Cream cream") * 37 + named("Whey") * 2 + named("Ghee", "Milk")
    assert answer("frequent_rejected_words", search_hits=hits) == [
        ("milk", "cream", 40, 37),
        ("milk", "whey", 40, 2),
    ]


def test_rule_regression_uses_latest_review_per_case(answer):
    labels = [
        make_review(1, "Milk", "FAIL"),
        make_review(2, "Milk", "PASS"),
        make_review(3, "Milk Soap", "FAIL"),
    ]
    labels += [
        make_review(4, "Cream", "PASS"),
        make_review(5, None, "PASS"),
        make_review(6, "Soap", "FAIL"),
    ]
    labels += [
        make_review(7, "Milky", "UNCLEAR", number=2),
        make_review(8, "Milky", "PASS"),
    ]
    assert answer("rule_regression", match_labels=labels) == [
        ("milk", 1, 1, 2, 1, 1 / 2, 1 / 3)
    ]


def test_repeated_reviews_do_not_fan_out_verdicts(answer):
    items = [
        {"idx": n, "description": text, "categories": "Dairy"}
        for n, text in enumerate("abc")
    ]
    reply = json.dumps(
        {"results": [{"idx": 0, "label": "pass"}, {"idx": 2, "label": "FAIL"}]}
    )
    calls = [(n, n, "milk", 0, 1, at(n), items, reply) for n in (1, 2)]
    labels = [
        make_review(1, "a", "PASS"),
        make_review(2, "a", "FAIL"),
        make_review(3, "b", "PASS"),
    ]
    assert answer("judge_against_labels", judge_calls=calls, match_labels=labels) == [
        ("milk", "PASS", "FAIL", 2, 1),
        ("milk", "UNCLEAR", "PASS", 2, 1),
    ]


def test_churn_compares_against_previous_date_with_products(answer):
    products_by_day = {1: "ab", 3: [None], 9: "bcd", 10: "bcd"}
    hits = [
        on(day_num, product_id=product_id)
        for day_num, ids in products_by_day.items()
        for product_id in ids
    ]
    assert answer("assortment_churn", search_hits=hits) == [
        ("007", "milk", day(9), day(1), 3, 2, 1),
        ("007", "milk", day(10), day(9), 3, 0, 0),
    ]


def test_drilldown_overlap_counts_products_not_found_by_breadth_terms(answer):
    buckets = [(0, "shelf", ["milk"], ["milk", "oat milk", "soy milk"])]
    hits = named("Oat Milk") + named("Oat Milk", "Oat Milk 2", search_term="oat milk")
    assert answer(
        "breadth_drilldown_overlap", search_hits=hits, term_buckets=buckets
    ) == [
        ("oat milk", "shelf", 2, 1, 1, 0.5),
        ("soy milk", "shelf", 0, 0, 0, None),
    ]


def test_price_duration_counts_from_start_of_constant_price_streak(answer):
    hits = [
        on(1),
        on(2),
        on(3, 0.0),
        on(5, 1.0),
        on(5, 4.0, hour=7),
        on(5, 3.0, hour=7),
        on(6),
    ]
    assert answer("price_changes", search_hits=hits) == [
        ("007", "001", day(5), 3.0, day(2), 2.0, 1.5, 4),
        ("007", "001", day(6), 2.0, day(5), 3.0, 2 / 3, 1),
    ]


def test_price_calendar_forward_fills_up_to_seven_days(answer):
    hits = [on(1), on(10, 8.0), on(11, None)]
    assert [row[2:] for row in answer("price_calendar", search_hits=hits)] == [
        *((day(1 + age), 2.0, age, 2.0) for age in range(8)),
        (day(10), 8.0, 0, 3.0),
        (day(11), 8.0, 1, 4.0),
    ]


def test_promotion_period_spans_unobserved_dates(answer):
    promos = {1: 1.5, 5: 1.0, 6: 2.0, 7: 1.5, 8: 0, 9: None}
    hits = [
        on(n, raw=json.dumps({"items": [{"price": {"promo": promos[n]}}]}))
        for n in promos
    ]
    assert [row[2:] for row in answer("promo_spells", search_hits=hits)] == [
        (day(1), day(5), 2, 1.0, 0.5),
        (day(7), day(7), 1, 1.5, 0.25),
    ]


def test_median_averages_middle_two_prices_for_even_offer_count(answer):
    hits = [on(1, 1.0), on(1, 2.0, product_id=None), on(1, 4.0, search_term="Milk")]
    hits += [on(1, 9.0, location_id="008"), on(1, 0.0, product_id="free")]
    hits += [on(1, 5.0, location_id=store_id) for store_id in ("009", "unlisted")]
    assert answer("term_price_summary", search_hits=hits) == [
        (day(1), None, "milk", 2, 2, 1, 5.0, 5.0, 5.0, 5.0),
        (day(1), "Ash", "milk", 4, 2, 1, 1.0, 3.0, 4.0, 9.0),
    ]


def test_price_rollup_starts_weeks_on_monday_and_separates_null_city_from_subtotal(
    answer,
):
    actual = answer("price_rollup", search_hits=[on(2), on(3, 0.0, location_id="009")])
    assert len(actual) == 14
    assert [row for row in actual if row[0] in (0, 6, 7)] == [
        (0, day(-4), "shelf", "Ash", 1, 1, 1, 2.0),
        (0, day(3), "shelf", None, 1, 0, 1, None),
        (6, None, None, None, 1, 0, 1, None),
        (6, None, None, "Ash", 1, 1, 1, 2.0),
        (7, None, None, None, 2, 1, 1, 2.0),
    ]


def test_cheapest_offers_breaks_ties_by_store_and_product(answer):
    hits = [
        on(1, location_id="008", product_id="a"),
        on(1, product_id="c"),
        on(1, product_id="b"),
    ]
    hits += [on(1, 9.0), on(1, 1.0, search_term="MILK"), on(1, 0.5, location_id="009")]
    assert [row[3:] for row in answer("cheapest_offers", search_hits=hits)] == [
        (1, "007", "001", 1.0),
        (2, "007", "b", 2.0),
        (3, "007", "c", 2.0),
    ]


def test_chain_price_as_of_join_looks_back_three_days_and_never_forward(answer):
    def make_listing(record_id, number, price):
        payload = {"query": "milk", "name": "Milk", "zipcode": "00123", "price": price}
        return make_scraper_record(
            record_id, payload | {"url": f"/{record_id}"}, run_ts=at(number)
        )

    listings = [
        make_listing(1, 1, "$1"),
        make_listing(2, 5, "$4"),
        make_listing(3, 5, "$8"),
        make_listing(4, 6, "$1"),
    ]
    hits = [on(2, 2.0), on(2, 4.0, location_id="008")]
    actual = answer("retailer_price_gaps", search_hits=hits, scraper_records=listings)
    assert [(row[0], *row[4:]) for row in actual] == [
        (day(1), 1, 1.0, None, None, None),
        (day(5), 2, 6.0, day(2), 3.0, 2.0),
        (day(6), 1, 1.0, None, None, None),
    ]


def test_basket_index_compares_only_items_priced_on_both_dates(answer):
    price_rows = [
        (1, 1, "milk", 2.0),
        (2, 2, "milk", 9.0),
        (3, 2, "milk", 3.0),
        (3, 2, "tea", 5.0),
    ]
    price_rows.append((4, 3, "tea", 5.0))
    searches, details = [], []
    for n, (run_id, day_num, term, price) in enumerate(price_rows):
        run_fields = {"run_id": run_id, "run_ts": at(day_num), "feed": "basket"}
        searches.append(response(n, term, search_term=term, **run_fields))
        details.append(make_detail_response(n, price, run_id=run_id, product_id=term))
    assert answer(
        "basket_cost", search_responses=searches, detail_responses=details
    ) == [
        ("007", day(1), 1, 2.0, False, day(1), 100.0),
        ("007", day(2), 2, 8.0, True, day(1), 150.0),
        ("007", day(3), 1, 5.0, False, day(1), None),
    ]


def test_store_ranking_matches_reference_greedy_set_cover(answer):
    rng = random.Random(6)
    stores = [(f"{n:02}", f"zip {n % 7}", "Ash" if n < 14 else None) for n in range(20)]
    assortments = {
        store_id: set(rng.sample(range(30), rng.randrange(9)))
        for store_id, *_ in stores
    }
    stores.append(("bare", None, "Elm"))
    hits = [
        hit(location_id=store_id, product_id=str(n))
        for store_id in assortments
        for n in assortments[store_id]
    ] * 2
    hits += [hit(location_id="unlisted"), hit(location_id="bare", product_id=None)]
    assortments["bare"] = set()

    expected = []
    for area_type, col_idx in (("zipcode", 1), ("city", 2)):
        for area in {store[col_idx] for store in stores} - {None}:
            remaining_ids = sorted(
                store[0] for store in stores if store[col_idx] == area
            )
            area_products, covered = (
                set().union(*map(assortments.get, remaining_ids)),
                set(),
            )
            for rank in range(1, len(remaining_ids) + 1):
                best_id = max(
                    remaining_ids,
                    key=lambda store_id: len(assortments[store_id] - covered),
                )
                remaining_ids.remove(best_id)
                marginal_gain = len(assortments[best_id] - covered)
                covered |= assortments[best_id]
                coverage = len(covered) / len(area_products) if area_products else None
                expected.append(
                    (
                        area_type,
                        area,
                        best_id,
                        rank,
                        len(assortments[best_id]),
                        marginal_gain,
                        coverage,
                    )
                )
    actual = answer("stores_worth_searching", search_hits=hits, store_locations=stores)
    assert actual == sorted(expected)
