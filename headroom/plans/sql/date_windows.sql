-- The windows over which facts are summed: the last 30 days, and each instance's custom range.
SELECT * FROM (VALUES
    ('recent', DATE '2025-05-27', DATE '9999-12-31', 30),
    ('main', DATE '2025-05-20', DATE '2025-06-19', 30),
    ('fortnight', DATE '2025-06-12', DATE '2025-06-25', 13),
    ('quarter', DATE '2025-03-08', DATE '2025-06-06', 90)
) AS spans (span, first_day, last_day, scale_days)
