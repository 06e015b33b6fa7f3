-- uses: logged_results
WITH entries AS (
    SELECT call_id, unnest(result -> '$[*]') AS entry,
           generate_subscripts(result -> '$[*]', 1)::INT AS entry_no
    FROM logged_results
    WHERE tool_name = 'query_energy' AND list_distinct(json_type(result, '$[*]')) = ['OBJECT']
)
SELECT call_id, entry_no,
       if(regexp_full_match(entry ->> 'month', '\d{4}-\d\d-\d\d'),
          try_cast(entry ->> 'month' AS DATE), NULL) AS month,
       if(json_type(entry, 'electricity_kwh') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(entry ->> 'electricity_kwh' AS DOUBLE), NULL) AS electricity_kwh,
       if(json_type(entry, 'gas_kwh') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(entry ->> 'gas_kwh' AS DOUBLE), NULL) AS gas_kwh
FROM entries
