SELECT flag_text, available, count(*) AS row_count FROM typed_calendar GROUP BY ALL
