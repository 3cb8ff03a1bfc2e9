"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import datetime

from pyspark.sql.functions import col, lit, struct

from shelfspark.functions import amounts, dates, json_text, products, text
from shelfspark.functions.stats import wilson_interval
from tests.builders import apply_column_function, at, day, make_df, values


def test_normalize_term_keeps_punctuation_and_normalizes_whitespace(spark):
    expected = {
        "  2%   Milk ": "2% milk",
        "\tOAT  milk\n": "oat milk",
        " ": "",
        None: "",
    }
    assert apply_column_function(spark, text.normalize_term, expected) == expected


def test_trim_and_collapse_use_the_same_whitespace_characters(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    trimmed = apply_column_function(spark, text.trim_white_space, characters)
    collapsed = apply_column_function(spark, text.normalize_term, characters)
    whitespace = {character for character, result in trimmed.items() if not result}
    assert len(whitespace) == 25
    assert whitespace == {
        character for character, result in collapsed.items() if not result
    }


def test_normalized_text_is_not_trimmed(spark):
    expected = {"Jalapeño® 2%!": "jalape o 2 ", "(Milk)": " milk ", None: ""}
    assert apply_column_function(spark, text.normalize_text, expected) == expected


def test_tokenize_preserves_order_and_duplicates(spark):
    expected = {
        "2% Milk": ["2", "milk"],
        "half & half": ["half", "half"],
        "%%": [],
        None: [],
    }
    assert apply_column_function(spark, text.tokenize, expected) == expected


def test_split_categories_splits_on_commas_within_a_label(spark):
    expected = {
        "Office, School, & Crafts": ["office", "school", " crafts"],
        "a,\t,": ["a"],
        None: [],
    }
    assert apply_column_function(spark, text.split_categories, expected) == expected


def test_strip_phrases_removes_whole_words_in_one_pass(spark):
    pattern = text.strip_pattern(lit(["12", "32", "gluten", "gluten free"]))
    expected = {
        "a 12 32 b": "a 32 b",
        "32 oz": " oz",
        "132 oz": "132 oz",
        "gluten free": " free",
    }
    assert (
        apply_column_function(
            spark, lambda column: text.strip_phrases(column, pattern), expected
        )
        == expected
    )


def test_json_must_be_exactly_one_complete_value(spark):
    objects = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    non_objects = ["[]", "null", "1.5", '"text"', "[{}]"]
    malformed = [
        None,
        "",
        "<html>",
        '{"a": [1',
        "{} x",
        "{},{}",
        "{}] x",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    inputs = objects + non_objects + malformed
    assert apply_column_function(spark, json_text.is_json, inputs) == {
        item: item not in malformed for item in inputs
    }
    assert apply_column_function(spark, json_text.is_json_object, inputs) == {
        item: item in objects for item in inputs
    }


def test_parse_instant_requires_iso_8601_and_defaults_to_utc(spark):
    valid_cases = {
        "2025-03-01T10:20:30": at(1, 10, 20, 30),
        "2025-03-01T10:20": at(1, 10, 20),
        "2025-03-01T10:20:30.25Z": at(1, 10, 20, 30.25),
        "2025-03-01T10:20:30.1234569+00:00": at(1, 10, 20, 30.123456),
        "2025-03-01T22:00:00-06:00": at(2, 4),
        "20250301T102030+0130": at(1, 8, 50, 30),
    }
    invalid_inputs = [
        None,
        "",
        "just now",
        "now",
        "2025-03-01",
        "2025-02-30T10:00:00",
        "2025-03-01T25:00:00",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, dates.parse_instant, expected) == expected


def test_utc_date_ignores_session_time_zone(spark):
    before_epoch = datetime.datetime(1969, 12, 31, 23, 59, 59, 500000, datetime.UTC)
    timestamps_df = make_df(
        spark, "time timestamp", [(before_epoch,), (at(1, 23, 59, 59.9),), (at(2),)]
    )
    actual = values(timestamps_df.withColumn("date", dates.utc_date("time")), "date")
    assert actual == [before_epoch.date(), day(1), day(2)]


def test_classify_temperature_prioritizes_frozen(spark):
    expected = {
        "Keep Refrigerated": "REFRIGERATED",
        "refrigerated or frozen": "FROZEN",
        "AMBIENT": "AMBIENT",
        "cool": None,
        None: None,
    }
    assert (
        apply_column_function(spark, products.classify_temperature, expected)
        == expected
    )


def test_parses_price_labels(spark):
    expected = {
        " $1,299.5 Each\t": ("single", 1299.5),
        "0": ("single", 0.0),
        "$1.99/lb": ("per_lb", 1.99),
        "89¢": ("cents", 0.89),
        "2 for $5": ("multi", 2.5),
        "3/$1,000.00": ("multi", 1000 / 3),
        None: ("missing", None),
        " ": ("missing", None),
    }
    unparseable = [
        "0 for $5",
        "2 for 5",
        "$1.999",
        "$12,34",
        "$1 - $2",
        "$.99",
        "٣",
        "Sold out",
    ]
    expected |= dict.fromkeys(unparseable, ("unparsed", None))

    def parse(column):
        label = amounts.normalize_label(column)
        form = amounts.price_form(label)
        return struct(form, amounts.parse_unit_price(label, form))

    parsed = apply_column_function(spark, parse, expected)
    assert {
        label: tuple(result.values()) for label, result in parsed.items()
    } == expected


def test_parses_pack_sizes(spark):
    expected = {
        "6 ct / 1/2 GAL ": ("fl oz", 384.0),
        "5.3oz": ("oz", 5.3),
        "16 fl. oz.": ("fl oz", 16.0),
        "1 kg": ("oz", 1000 / 28.349523125),
        "2 each": ("ct", 2.0),
    }
    expected |= dict.fromkeys(
        [None, "assorted", "1/0 lb", "0 oz", "0 ct / 2 oz", "2 flx ozx"]
    )
    parsed = apply_column_function(
        spark,
        lambda size: amounts.parse_pack_size(amounts.normalize_label(size)),
        expected,
    )
    assert {
        label: size and tuple(size.values()) for label, size in parsed.items()
    } == expected


def test_wilson_bounds_are_exact_at_zero_and_one(spark):
    counts_df = make_df(
        spark, "good bigint, bad bigint", [(0, 0), (0, 7), (7, 0), (8, 2)]
    )
    lower, upper = wilson_interval(col("good"), col("bad"), 1.96)
    bounds = counts_df.orderBy("good", "bad").select(lower, upper).collect()
    assert tuple(bounds[0]) == (None, None)
    assert (bounds[1][0], bounds[2][1]) == (0.0, 1.0)
    assert [round(bound, 3) for bound in bounds[3]] == [0.490, 0.943]
