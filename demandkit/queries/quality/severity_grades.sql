SELECT * FROM (VALUES ('LOW', 1, 10), ('MEDIUM', 11, 100), ('HIGH', 101, 1000), ('CRITICAL', 1001, 1e18))
    grades(severity, fewest, most)
