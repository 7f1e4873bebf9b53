"""The parts of the corpus jobs' results that SQL can state, in DuckDB SQL. The tests compare the two."""

from string import ascii_lowercase, ascii_uppercase

from stayrank.llm.jobs import URL_RULES

_RULES = ", ".join(
    f"('{rule.verdict}', '{rule.host}', '{rule.path}')" for rule in URL_RULES
)

URL_RULE_MATCHES = f"""
WITH parts AS (
    SELECT page_id, coalesce(url, '') AS whole,
        translate(regexp_extract(whole, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host,
        regexp_extract(whole, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
    arg_max(ruling, length(domain || prefix)) AS verdict
FROM parts LEFT JOIN (VALUES {_RULES}) rules(ruling, domain, prefix)
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

BASE_QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(words[:-3]) AS a, unnest(words[2:-2]) AS b, unnest(words[3:]) AS c,
        unnest(range(len(words) - 2)) AS place
    FROM split WHERE len(words) > 2
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 3))
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM covered GROUP BY ALL) USING (doc_id)
"""
