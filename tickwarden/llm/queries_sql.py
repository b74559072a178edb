"""DuckDB reference SQL for the parts of the corpus queries expressible in SQL. Tests compare results against it."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}) AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(least(len(w), greatest(len(w) - 4, 1))), lambda i: array_to_string(w[i + 1 : i + 5], ' '))) AS shingles
    FROM words),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT one, target FROM links JOIN reached ON other = doc_id)
SELECT doc_id, len(shingles) AS n_shingles, min(target) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS w, least(len(w), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
        unnest(list_transform(range(len(w) - size + 1), lambda i: array_to_string(w[i + 1 : i + size], ' '))) AS phrase
    FROM items WHERE size > 0),
phrases AS (
    SELECT doc_id, unnest(range(len(w) - size + 1)) AS start,
        unnest(list_transform(range(len(w) - size + 1), lambda i: array_to_string(w[i + 1 : i + size], ' '))) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON len(w) >= size),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM phrases JOIN windows USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

UNIGRAM_SCORES = f"""
WITH
tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
        unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}), ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

QUALITY_MEASURES = f"""
WITH
texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS w,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(w) - 2)) AS start,
        unnest(list_transform(range(len(w) - 2), lambda i: array_to_string(w[i + 1 : i + 3], ' '))) AS phrase
    FROM texts),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
