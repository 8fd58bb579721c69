-- Every column of either side with both definitions.
WITH defs AS (
    SELECT table_name, side, def.column_name, def,
           def.type_owner IS NOT NULL OR def.data_type IN ('LONG', 'LONG RAW', 'BFILE', 'XMLTYPE') AS unsupported
    FROM (SELECT table_name, side, unnest(column_defs) AS def FROM dict_tables)
)
SELECT table_name, column_name, a.def AS a, b.def AS b,
       a.unsupported AS unsupported_a, b.unsupported AS unsupported_b
FROM (SELECT * FROM defs WHERE side = 'A') a
FULL JOIN (SELECT * FROM defs WHERE side = 'B') b USING (table_name, column_name)
