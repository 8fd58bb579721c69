-- The enabled foreign keys of side A whose parent exists there.
SELECT * FROM {{links}} WHERE parent IN (SELECT table_name FROM dict_tables WHERE side = 'A')
