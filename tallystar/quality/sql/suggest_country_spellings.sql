-- The nearest known country for each unknown billing country, by trying every pair.
-- levenshtein() counts bytes, so each pair is first rewritten with one ASCII character per letter.
WITH known AS (
    SELECT country, lower(nfc_normalize(trim(country, ' '))) AS known_key
    FROM film_country
    WHERE known_key <> ''
),
typed AS (
    SELECT billing_country, count(*) AS invoices,
           lower(nfc_normalize(trim(billing_country, ' '))) AS typed_key
    FROM music_invoices
    GROUP BY billing_country
),
pairs AS (
    SELECT *,
           array_to_string(list_distinct(string_split(typed_key || known_key, '')), '') AS letters,
           (SELECT string_agg(chr(CAST(n AS INTEGER)), '') FROM range(1, 128) AS t (n)) AS ascii
    FROM typed, known
    WHERE abs(length(typed_key) - length(known_key)) <= 2
),
measured AS (
    SELECT billing_country, country AS suggestion,
           levenshtein(translate(typed_key, letters, ascii), translate(known_key, letters, ascii))
               AS distance
    FROM pairs
),
nearest AS (
    SELECT *
    FROM measured
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY billing_country ORDER BY distance, suggestion) = 1
)
SELECT billing_country, invoices, suggestion, CAST(distance AS INTEGER) AS distance
FROM typed
LEFT JOIN nearest USING (billing_country)
WHERE typed_key <> '' AND typed_key NOT IN (SELECT known_key FROM known)
