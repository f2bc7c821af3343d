"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_TERMS = rf"unnest(regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"


def _shingle_components_sql(shingle_words: int, threshold_percent: int) -> str:
    return rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i + 1:i + {shingle_words}], ' ')
        FOR i IN range(greatest(len(words) - {shingle_words - 1}, 1))
    ]) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= {threshold_percent} * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size"""


NEAR_DUPLICATES = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_shingle_components_sql(3, 85)})"
)

SIMILAR_DOCUMENT_GROUPS = _shingle_components_sql(5, 80)

RANKED_DOCUMENTS = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents)
    GROUP BY ALL),
totals AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf)::BIGINT AS length FROM postings),
norms AS (
    SELECT doc_id, 25 + (75 * sum(tf)::BIGINT * documents) // length AS norm
    FROM postings, totals GROUP BY doc_id, documents, length),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, documents),
scores AS (
    SELECT item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
