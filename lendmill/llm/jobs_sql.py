"""DuckDB SQL reference implementations of selected jobs in ``jobs``, which enumerate every window by brute force."""

_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
    WITH items AS (SELECT item_id::varchar AS item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item_id,
            unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM items WHERE size > 0),
    texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    runs AS (
        SELECT doc_id, size, unnest(starts) AS start,
            unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN starts]) AS run
        FROM (
            SELECT *, range(1, len(words) - size + 2) AS starts
            FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0))),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
        FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(h.n_hit, 0) AS n_hit, coalesce(h.n_items, 0) AS n_items,
        sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * h.n_hit >= len(words), false) AS contaminated
    FROM texts LEFT JOIN hits h USING (doc_id)"""

REPEATED_BYTES = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
    suffixes AS (
        SELECT doc_id, unnest(range(n_bytes)) AS start,
            unnest([bytes[i + 1:i + 100] FOR i IN range(n_bytes)]) AS prefix
        FROM texts),
    judged AS (
        SELECT *, octet_length(prefix) = 100
            AND row_number() OVER (PARTITION BY prefix ORDER BY doc_id, start) > 1 AS repeats
        FROM suffixes),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY start ROWS 99 PRECEDING) AS removed FROM judged),
    marked AS (
        SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY start) AS opens
        FROM covered)
    SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
        sha256(unhex(coalesce(string_agg(hex(prefix[1:1]), '' ORDER BY start) FILTER (NOT removed), ''))) AS kept_sha256
    FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id, n_bytes"""
