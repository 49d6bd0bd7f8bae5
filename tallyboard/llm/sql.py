"""Reference DuckDB SQL queries for validating the corpus jobs."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS item_word,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), matches AS (
    SELECT *, first_word - item_word AS shift,
        first_word - dense_rank() OVER (PARTITION BY doc_id, item_id, first_word - item_word ORDER BY first_word) AS run
    FROM passages JOIN windows USING (passage)
), runs AS (
    SELECT doc_id, item_id, min(first_word) AS start, max(first_word + width) AS stop
    FROM matches GROUP BY doc_id, item_id, shift, run
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items, max(stop - start) AS most
    FROM (SELECT *, unnest(range(start, stop)) AS word FROM runs) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated,
    coalesce(most, 0) AS longest_match
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""
