-- The days of service, ends included, that each bucket covers.
FROM (VALUES ('<6 months', 0, 180), ('6-12 months', 181, 365), ('1-3 years', 366, 1095),
             ('3+ years', 1096, 99999)) AS buckets (bucket, first_day, last_day)
