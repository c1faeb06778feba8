-- Dense source row numbers by row_id and the staging key built on them.
SELECT row_id, row_number() OVER (ORDER BY row_id) AS source_row_number,
       md5('form_response-' || CAST(row_number() OVER (ORDER BY row_id) AS VARCHAR)) AS form_response_pk
FROM form_response
