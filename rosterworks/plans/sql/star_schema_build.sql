-- uses: hash_dimension
SELECT *, count(*) OVER (PARTITION BY dimension, member_key) > 1 AS key_clash FROM hash_dimension
