-- uses: curated
WITH units(word, base, factor) AS (
    VALUES ('oz', 'oz', 1::DOUBLE), ('lb', 'oz', 16), ('g', 'oz', 1 / 28.349523125),
        ('kg', 'oz', 1000 / 28.349523125), ('fl oz', 'fl oz', 1), ('fl. oz.', 'fl oz', 1),
        ('pt', 'fl oz', 16), ('qt', 'fl oz', 32), ('gal', 'fl oz', 128),
        ('ml', 'fl oz', 1 / 29.5735295625), ('l', 'fl oz', 1000 / 29.5735295625),
        ('ct', 'ct', 1), ('each', 'ct', 1)
), parsed AS (
    SELECT DISTINCT size,
        regexp_extract(
            lower(regexp_replace(size, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
            '^(?:(\d+) ct / )?(?:(\d+)/(\d+)|(\d+(?:\.\d+)?)) *([a-z].*)$',
            ['pieces', 'numerator', 'denominator', 'number', 'word']
        ) AS part
    FROM curated
), packs AS (
    SELECT size, base AS base_unit,
        coalesce(try_cast(part.pieces AS DOUBLE), 1) * coalesce(
            try_cast(part.number AS DOUBLE),
            try_cast(part.numerator AS DOUBLE) / nullif(try_cast(part.denominator AS DOUBLE), 0)
        ) * factor AS quantity
    FROM parsed JOIN units ON units.word = part.word
)
SELECT snapshot_date, location_id, search_term, product_id, size, price, base_unit, quantity,
    CASE WHEN price > 0 THEN price / quantity END AS unit_price
FROM curated LEFT JOIN (FROM packs WHERE quantity > 0) USING (size)
