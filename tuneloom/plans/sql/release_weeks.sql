-- The default release calendar, with each week's bounds as text.
SELECT week_start, week_start::VARCHAR AS first_day, (week_start + 7)::VARCHAR AS next_first_day
FROM (SELECT DATE '2025-03-02' + 7 * number::INT AS week_start FROM range(17) weeks(number))
