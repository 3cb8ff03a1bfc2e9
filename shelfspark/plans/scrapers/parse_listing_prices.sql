SELECT record_id, price_text,
    CASE
        WHEN coalesce(label, '') = '' THEN 'missing'
        WHEN label SIMILAR TO '\$?(\d+|\d{1,3}(,\d{3})+)(\.\d{1,2})?( each)?' THEN 'single'
        WHEN label SIMILAR TO '\$?(\d+|\d{1,3}(,\d{3})+)(\.\d{1,2})?/lb' THEN 'per_lb'
        WHEN label SIMILAR TO '\d+¢' THEN 'cents'
        WHEN label SIMILAR TO '\d+( for |/)\$(\d+|\d{1,3}(,\d{3})+)(\.\d{1,2})?' AND numbers[1] > 0
            THEN 'multi'
        ELSE 'unparsed'
    END AS price_form,
    CASE
        WHEN price_form IN ('single', 'per_lb') THEN numbers[1]
        WHEN price_form = 'cents' THEN numbers[1] / 100
        WHEN price_form = 'multi' THEN numbers[2] / numbers[1]
    END AS amount
FROM (
    SELECT record_id, payload ->> 'price' AS price_text,
        lower(regexp_replace(price_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS label,
        regexp_extract_all(replace(label, ',', ''), '\d+(\.\d+)?')::DOUBLE[] AS numbers
    FROM scraper_records
)
