WITH payloads AS (
  SELECT page_id, coalesce(html, '') AS html, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
    max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
  FROM pages)
SELECT page_id, strlen(html) AS payload_bytes,
  array_to_string([
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, place, 5))::INT]
    FOR place IN range(1, 160, 5)], '') AS payload_digest,
  if(page_id = response, 'response', 'revisit') AS record_type,
  nullif(response, page_id) AS refers_to
FROM payloads
