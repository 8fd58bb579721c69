-- Nulls, lengths, ranges and scales of every stored column of the keyed twins.
WITH stored AS (
    SELECT 'buyer_a' AS source, to_json(t) AS cells
    FROM (SELECT COLUMNS(* EXCLUDE badge)::VARCHAR, repeat('.', octet_length(badge)) AS badge FROM buyer_a) t
    UNION ALL SELECT 'buyer_b', to_json(t)
    FROM (SELECT COLUMNS(* EXCLUDE badge)::VARCHAR, repeat('.', octet_length(badge)) AS badge FROM buyer_b) t
    UNION ALL SELECT 'purchase_a', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM purchase_a) t
    UNION ALL SELECT 'purchase_b', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM purchase_b) t
    UNION ALL SELECT 'purchase_line_a', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM purchase_line_a) t
    UNION ALL SELECT 'purchase_line_b', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM purchase_line_b) t
),
layouts AS (
    SELECT table_name AS source, column_name AS name, data_type FROM information_schema.columns
    WHERE regexp_full_match(table_name, '(buyer|purchase|purchase_line)_[ab]')
),
typed AS (
    SELECT source, name, cells, (cells ->> name) AS cell,
           if(data_type IN ('VARCHAR', 'BLOB'), cell, NULL) AS text,
           if(regexp_matches(data_type, 'INT|DECIMAL'), cell, NULL) AS number
    FROM layouts LEFT JOIN stored USING (source)
)
SELECT upper(source[:-3]) AS table_name, upper(source[-1]) AS side, upper(name) AS column_name,
       count(cells) AS row_count, count(cells) - count(cell) AS null_count, max(strlen(text)) AS max_bytes,
       min(number::DECIMAL(38, 3)) AS min_number, max(number::DECIMAL(38, 3)) AS max_number,
       max(length(rtrim(string_split(number || '.', '.')[2], '0')))::INTEGER AS max_scale
FROM typed GROUP BY ALL
