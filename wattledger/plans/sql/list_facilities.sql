SELECT row_number() OVER (ORDER BY facility_id) AS list_position, * EXCLUDE (opened_on)
FROM facilities
