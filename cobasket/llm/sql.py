"""DuckDB reference SQL for the parts of the corpus queries that SQL can express."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from cobasket.llm.license_notices import PHRASES
from cobasket.llm.queries import REPEAT_WINDOW, URL_RULES

_TEXT = "coalesce(text, '')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _repeats_cte(width: int, partition_by: str) -> str:
    """Build the ``texts`` and ``repeats`` CTEs.

    ``repeats`` holds the word positions covered by n-grams that occur more than once within a
    ``partition_by`` group.
    """
    return f"""
    WITH texts AS (SELECT *, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    runs AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM places
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
        QUALIFY count(*) OVER ahead = {width}),
    repeats AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + {width})) AS place
        FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1))
    """


SUBSTRING_DEDUP_SQL = f"""
    {_repeats_cte(REPEAT_WINDOW, "run")}
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept, '')) AS kept_sha256
    FROM texts LEFT JOIN (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
        FROM places ANTI JOIN repeats USING (doc_id, place) GROUP BY doc_id) USING (doc_id)
"""

QUALITY_MEASUREMENTS_SQL = f"""
    {_repeats_cte(3, "doc_id, run")}
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM (SELECT *, list_filter(string_split({_TEXT}, chr(10)),
                                lambda line: regexp_matches(line, {_WORD})) AS lines FROM texts)
    LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM repeats GROUP BY doc_id) USING (doc_id)
"""

# DuckDB has no CRC-32, so it is computed bit by bit with the reversed polynomial 0xEDB88320.
UNIGRAM_SCORES_SQL = f"""
    WITH RECURSIVE checksums(doc_id, step, state) AS (
        SELECT doc_id, 0, 4294967295 FROM documents
        UNION ALL
        SELECT doc_id, step + 1, xor(state >> 1, 3988292384 * (
            xor(state, ascii(substr(doc_id::VARCHAR, step // 8 + 1, 1)) >> step % 8) & 1))
        FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)),
    tokens AS (
        SELECT doc_id, held_out,
               unnest(list_append(regexp_extract_all({_lower(_TEXT)}, {_WORD}), ' ')) AS token
        FROM documents JOIN (
            SELECT doc_id, xor(arg_max(state, step), 4294967295) % 7 = 2 AS held_out
            FROM checksums GROUP BY doc_id) USING (doc_id)),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
           (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts)))
               AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

URL_RULES_SQL = f"""
    WITH rules(domain, start) AS (
        VALUES {", ".join(str((rule.host, rule.path)) for rule in URL_RULES)}),
    parsed AS (
        SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule
    FROM parsed LEFT JOIN rules
      ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    GROUP BY page_id, host, path
"""

LICENSE_PHRASES_SQL = f"""
    WITH phrases(phrase, label) AS (VALUES {", ".join(map(str, PHRASES.items()))}),
    texts AS (
        SELECT doc_id, regexp_extract_all({_lower(_TEXT)}, {_ALPHANUMERIC_WORD}) AS words
        FROM documents),
    found AS (
        SELECT doc_id, label, place - step AS start
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM texts)
        JOIN (SELECT *, unnest(parts) AS word, generate_subscripts(parts, 1) AS step
              FROM (SELECT label, string_split(phrase, ' ') AS parts FROM phrases)) USING (word)
        GROUP BY doc_id, label, parts, start HAVING count(*) = len(parts))
    SELECT doc_id, n_words, count(start) AS n_base, min(start) AS first_word,
           max(start) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN found USING (doc_id)
    GROUP BY doc_id, n_words
"""
