SELECT min(pdate) AS first_date, max(pdate) AS last_date, count(DISTINCT pdate) AS days FROM readings
