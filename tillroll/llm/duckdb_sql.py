"""DuckDB SQL for the corpus query columns that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

RULE_STATISTICS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        [l FOR l IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_zip(words[:-3], words[2:-2], words[3:])) AS three
    FROM split WHERE len(words) >= 3
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(split.words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

NAMED_LICENSES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split
), places AS (
    SELECT doc_id, place,
        CASE WHEN a IN ('mit', 'apache') AND b = 'license' THEN a
            WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""
