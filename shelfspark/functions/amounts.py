"""Parse advertised prices and pack sizes from shelf labels."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    replace,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shelfspark.functions import ColumnOrName
from shelfspark.functions.text import null_to_empty_string, trim_white_space

_MONEY = r"(?:\d{1,3}(?:,\d{3})++|\d+)(?:\.\d\d?)?"

PRICE_FORMS = {
    "missing": "",
    "single": rf"\$?{_MONEY}(?: each)?",
    "per_lb": rf"\$?{_MONEY}/lb",
    "cents": r"\d+¢",
    "multi": rf"0*[1-9]\d*(?: for |/)\${_MONEY}",
}

GRAMS_PER_OUNCE = 28.349523125
MILLILITRES_PER_FLUID_OUNCE = 29.5735295625

# Maps each unit to (base unit, conversion factor to the base unit).
UNITS = {
    "oz": ("oz", 1.0),
    "lb": ("oz", 16.0),
    "g": ("oz", 1 / GRAMS_PER_OUNCE),
    "kg": ("oz", 1000 / GRAMS_PER_OUNCE),
    "fl oz": ("fl oz", 1.0),
    "fl. oz.": ("fl oz", 1.0),
    "pt": ("fl oz", 16.0),
    "qt": ("fl oz", 32.0),
    "gal": ("fl oz", 128.0),
    "ml": ("fl oz", 1 / MILLILITRES_PER_FLUID_OUNCE),
    "l": ("fl oz", 1000 / MILLILITRES_PER_FLUID_OUNCE),
    "ct": ("ct", 1.0),
    "each": ("ct", 1.0),
}

# Capture groups: pack count, integer part, decimal part, denominator, unit.
_SIZE = rf"\A(?:(\d+) ct / )?(\d+)(?:(\.\d+)|/(\d+))? *({'|'.join(map(re.escape, UNITS))})\z"


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a price or size label, as required by the parsers below."""
    return lower(trim_white_space(null_to_empty_string(text)))


def price_form(label: Column) -> Column:
    """Return the name of the price format that matches the entire label, or ``unparsed``."""
    cases = (
        when(label.rlike(rf"\A{pattern}\z"), name)
        for name, pattern in PRICE_FORMS.items()
    )
    return coalesce(*cases, lit("unparsed"))


def parse_unit_price(label: Column, price_format: Column) -> Column:
    """Parse dollars per item or pound: ``2 for $5`` gives 2.5 and ``89¢`` gives 0.89."""
    cleaned_label = replace(label, lit(","), lit(""))
    quantity = _parse_number(regexp_extract(cleaned_label, r"\d+", 0))
    amount = _parse_number(regexp_extract(cleaned_label, r"([\d.]++)\D*\z", 1))
    return (
        when(price_format.isin("single", "per_lb"), amount)
        .when(price_format == "cents", amount / 100)
        .when(price_format == "multi", try_divide(amount, quantity))
    )


def parse_pack_size(label: Column) -> Column:
    """Parse a size label into ``base_unit`` and ``quantity``: ``6 ct / 1/2 gal`` is 384 ``fl oz``.

    Returns null if the label is unrecognized or the quantity is zero.
    """
    pack_count, integer_part, decimal_part, denominator, unit = (
        regexp_extract(label, _SIZE, group) for group in range(1, 6)
    )
    base_units, factors = zip(*UNITS.values())
    item_size = try_divide(
        _parse_number(concat(integer_part, decimal_part)),
        _parse_number_or_one(denominator),
    )
    quantity = (
        _parse_number_or_one(pack_count) * item_size * _lookup_by_unit(unit, factors)
    )
    pack_size = struct(
        _lookup_by_unit(unit, base_units).alias("base_unit"), quantity.alias("quantity")
    )
    return when(quantity > 0, pack_size)


def _lookup_by_unit(unit: Column, values: tuple) -> Column:
    return try_element_at(map_from_arrays(lit(list(UNITS)), lit(list(values))), unit)


def _parse_number(text: Column) -> Column:
    return when(text != "", text).cast("double")


def _parse_number_or_one(text: Column) -> Column:
    return coalesce(_parse_number(text), lit(1.0))
