-- Every way to write a day of this century, in lower case.
SELECT DISTINCT lower(unnest([strftime(day, '%d-%b-%y'), strftime(day, '%-d-%b-%y')])) AS text, day::DATE AS day
FROM generate_series(DATE '2000-01-01', DATE '2099-12-31', INTERVAL 1 DAY) century(day)
