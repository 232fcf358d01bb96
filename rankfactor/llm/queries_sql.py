"""Unoptimised DuckDB reference SQL that defines the expected results of some corpus queries."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = _LOWER.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# Connected components: map each node in the symmetric edge list ``pairs`` to its lowest reachable id.
_COMPONENTS = """
    reach(id, other) AS (
        SELECT a, a FROM pairs UNION SELECT b, other FROM reach JOIN pairs ON id = a AND other < b),
    components AS (SELECT id, min(other) AS lowest FROM reach GROUP BY id)"""

EMBEDDING_DEDUP = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x != 0)) > 0),
    pairs AS (
        SELECT x.vec_id AS a, y.vec_id AS b
        FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
        WHERE a != b AND list_cosine_similarity(x.v, y.v) >= 0.93),
    {_COMPONENTS}
    SELECT vec_id, (SELECT count(*) FROM pairs WHERE a = vec_id) AS n_links,
           coalesce(lowest, vec_id) AS component_id, component_id = vec_id AS kept
    FROM embeddings LEFT JOIN components ON id = vec_id"""

BENCHMARK_CONTAMINATION = f"""
    WITH items AS (SELECT item_id, {_WORDS} AS words, least(10, len(words)) AS n FROM benchmark),
    windows AS (
        SELECT item_id, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
        FROM items WHERE n > 0),
    docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS first,
               unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
        FROM docs, (SELECT DISTINCT n FROM windows)),
    hit_words AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + n)) AS word
        FROM runs JOIN windows USING (run))
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hit_words USING (doc_id) GROUP BY doc_id"""

JACCARD_JOIN = rf"""
    WITH RECURSIVE docs AS (
        SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM docs WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    pairs AS (
        SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
        GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 90 * (x.n + y.n - count(*))),
    {_COMPONENTS}
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = docs.doc_id) AS n_shingles,
           coalesce(lowest, doc_id) AS component_id
    FROM docs LEFT JOIN components ON id = doc_id"""

URL_FILTER = f"""
    WITH rules(decision, domain, prefix) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
    urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS written,
               {_LOWER.format("written")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, arg_max(domain || prefix, len(domain || prefix)) AS rule,
           coalesce(arg_max(decision, len(domain || prefix)), 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY page_id, host, path"""
