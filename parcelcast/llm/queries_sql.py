"""DuckDB reference SQL for the queries in :mod:`parcelcast.llm.queries` that have exact results."""

EXACT_COPIES = r"""
    WITH hashed AS (
        SELECT doc_id, length(coalesce(text, '')) AS code_points,
               sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents)
    SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size,
           row_number() OVER ranked = 1 AS kept, text_sha256
    FROM hashed WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)"""

NEAREST_EMBEDDINGS = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x != 0]) > 0),
    measured AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
        FROM usable AS q JOIN usable AS c ON len(q.vector) = len(c.vector) AND q.vec_id != c.vec_id
        WHERE q.vec_id % 100 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
           vec_id, score
    FROM measured QUALIFY rank <= 10"""

SIMILAR_DOCUMENTS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingled AS (
        SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
                                        FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM worded WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
    links AS (
        SELECT a.doc_id, b.doc_id AS other_id FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id AS origin, doc_id FROM documents
        UNION SELECT origin, other_id FROM reached JOIN links USING (doc_id))
    SELECT origin AS doc_id, (SELECT count(*) FROM shingled WHERE shingled.doc_id = origin) AS n_shingles,
           min(doc_id) AS component_id
    FROM reached GROUP BY origin"""
