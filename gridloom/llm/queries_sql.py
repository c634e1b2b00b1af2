"""DuckDB SQL equivalent of the search report. Scores every document that shares a term with a benchmark item."""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

TOP_DOCUMENTS_PER_ITEM = f"""
WITH terms AS (SELECT place, doc_id, {_TERMS} AS term FROM (SELECT *, row_number() OVER () AS place FROM documents)),
    counts AS (SELECT place, doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
    corpus AS (SELECT count(DISTINCT place) AS n_documents, count(*) AS n_terms FROM terms),
    norms AS (
        SELECT place, 75 + 25 * count(*) * n_documents // n_terms AS m
        FROM terms, corpus GROUP BY place, n_documents, n_terms),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM counts, corpus GROUP BY term, n_documents),
    asked AS (SELECT item_id, text, {_TERMS} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)),
    scores AS (
        SELECT item_id, text, place, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
        FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (place) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
