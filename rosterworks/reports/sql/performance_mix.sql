-- uses: workforce_mix
SELECT * EXCLUDE (attribute) FROM workforce_mix WHERE attribute = 'performance'
