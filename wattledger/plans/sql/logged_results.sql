-- The JSON result in each logged response, null if it can't be read.
-- uses: logged_calls
SELECT call_id, tool_name, try_cast(tool_response AS JSON) AS response,
       if(json_type(response, '$[0].text') = 'VARCHAR',
          try_cast(response ->> '$[0].text' AS JSON), response) AS envelope,
       if(json_type(envelope, '$.rows[0][0]') = 'VARCHAR',
          try_cast(envelope ->> '$.rows[0][0]' AS JSON), NULL) AS result
FROM logged_calls
