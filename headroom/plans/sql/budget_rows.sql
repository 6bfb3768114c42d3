-- Every budget snapshot with its amounts as numbers.
SELECT COLUMNS(lambda name: name NOT LIKE '%micros'),
    try_cast(regexp_extract(COLUMNS('^campaign_budget_(.*_micros)$'), '^\s*([-+.\deE]+)\s*$', 1)
        AS DOUBLE) AS "\1"
FROM budgets
