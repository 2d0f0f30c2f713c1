"""What some of the queries return, stated plainly in DuckDB's SQL with no regard for scale. Tests compare the two.

The statements take ``doc_id`` to be unique and not null.
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM places
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized own JOIN sized other ON own.shingle = other.shingle AND own.doc_id <> other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))),
reached(doc_id, partner) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(partner) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents
"""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^ \t-\r]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8),
repeated AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)),
measured AS (
    SELECT doc_id, len(words) AS n_words, list_unique(words) AS n_distinct_words,
        len(lines) AS n_lines, CAST(len(lines) - list_unique(lines) AS BIGINT) AS n_dup_lines,
        length(regexp_replace(text, '[ \t-\r]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        length(regexp_replace(text, '[^\pL\pM]', '', 'g')) AS n_letters,
        length(regexp_replace(text, '\P{Lu}', '', 'g')) AS n_capitals,
        (SELECT count(DISTINCT covered) FROM repeated WHERE repeated.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts),
failures AS (
    SELECT doc_id, CAST(sum(1 << number) AS BIGINT) AS bits, string_agg(rule, ',' ORDER BY number) AS rules
    FROM measured, LATERAL (VALUES
        (0, 'too_short', n_words < 20),
        (1, 'repeated_passages', 100 * n_repeat_words > 30 * n_words),
        (2, 'symbols', 4 * n_symbols > n_words),
        (3, 'repeated_lines', 2 * n_dup_lines > n_lines),
        (4, 'word_length', word_chars < 2 * n_words OR word_chars > 12 * n_words),
        (5, 'few_letters', 2 * n_letters < word_chars),
        (6, 'shouting', 2 * n_capitals > n_letters),
        (7, 'small_vocabulary', n_distinct_words * n_distinct_words < 2 * n_words)) checks(number, rule, failed)
    WHERE failed
    GROUP BY doc_id)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    bits IS NULL AS kept, coalesce(bits, 0) AS failure_bits, coalesce(rules, '') AS failed_rules
FROM measured LEFT JOIN failures USING (doc_id)
"""

RANKED_SEARCH_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings),
weighed AS (
    SELECT doc_id, term, tf,
        CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS BIGINT) AS weight,
        75 + 25 * sum(tf) OVER (PARTITION BY doc_id) * n_documents // n_terms AS norm
    FROM postings, corpus),
scores AS (
    SELECT id AS item_id, doc_id, CAST(sum(weight * (1000000000 * tf // (1000 * tf + 12 * norm))) AS BIGINT) AS score
    FROM terms JOIN weighed USING (term) WHERE is_item GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
