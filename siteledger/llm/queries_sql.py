"""DuckDB equivalents of the queries in this package that can be expressed in SQL."""

INTEGER_NEIGHBOURS = """
    WITH whole AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM whole q JOIN whole c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            CASE WHEN payload_bytes >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
        CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM payloads"""

_LOWERCASE_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size,
            unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM items WHERE size > 0
    ),
    following AS (
        SELECT doc_id, start, list(word) OVER next_ten AS words
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
        WINDOW next_ten AS (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        )
    ),
    passages AS (
        SELECT doc_id, start, words[:size] AS phrase
        FROM following, (SELECT DISTINCT size FROM windows)
    ),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM passages JOIN windows USING (phrase)
    )
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (
            SELECT coalesce(lang, 'und') AS lang,
                unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
            FROM documents
        )
    ),
    counts AS (
        SELECT lang, words, count(*) AS f
        FROM (
            SELECT lang,
                unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
            FROM pieces, range(1, 5) sizes(size)
        ) GROUP BY ALL
    ),
    candidates AS (
        SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1 AND f >= 30
    ),
    weakest AS (
        SELECT c.lang, phrase, c.f AS a, head.f AS l, tail.f AS r,
            (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
        JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
        JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
        WHERE NOT EXISTS (
            FROM candidates longer
            WHERE longer.lang = c.lang AND len(longer.words) > len(c.words)
                AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
                AND 100 * longer.f >= 80 * c.f
        )
        QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM weakest
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    QUALIFY rank <= 2000"""
