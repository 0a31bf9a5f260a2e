"""Independent statements, as SQL for DuckDB, of those parts of the queries that SQL can state.

They read views that are named after the tables. The tests compare the queries with them.
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INT + 1]
            FOR place IN range(1, 161, 5)], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM firsts
"""

EXACT_LICENSE_POSITIONS_SQL = r"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
triples AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM split
),
places AS (
    SELECT doc_id, place,
           CASE WHEN one = 'cc' AND two = 'by' THEN 'cc-by'
                WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl'
                WHEN one = 'all' AND two = 'rights' AND three = 'reserved' THEN 'reserved'
           END AS label
    FROM triples
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""

URL_RULES_SQL = """
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
           ('com', '/fr/'), ('com', '/de/')
),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

LARGEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings WHERE len(vector) > 0)
SELECT query.vec_id AS query_id, other.vec_id,
       list_inner_product(query.vector, other.vector) AS score
FROM vectors AS query JOIN vectors AS other ON other.vec_id != query.vec_id
WHERE query.vec_id % 20 = 0
QUALIFY row_number() OVER (PARTITION BY query.vec_id ORDER BY score DESC, other.vec_id) <= 20
"""
