"""DuckDB queries for the corpus reports expressible in SQL, over views named after the tables."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ITEM_WORDS = rf"""regexp_extract_all(
    {_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_NGRAM_STARTS = "range(1, len(words) - size + 2)"
_NGRAMS = f"[array_to_string(words[i:i + size - 1], ' ') FOR i IN {_NGRAM_STARTS}]"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ITEM_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ITEM_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (SELECT item_id, size, unnest({_NGRAMS}) AS run FROM items WHERE size > 0),
runs AS (
    SELECT doc_id, unnest({_NGRAM_STARTS}) AS start, unnest({_NGRAMS}) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM runs JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, {_LOWER.format("trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))")} AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 20 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS again
    FROM runs
),
judged AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_TRIGRAMS_CTE = """triples AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    WINDOW own AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY run IS NOT NULL
)"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id,
        regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
{_TRIGRAMS_CTE},
sets AS (
    SELECT doc_id, list(DISTINCT run) AS shingles FROM triples GROUP BY doc_id
    UNION ALL
    SELECT doc_id, [array_to_string(words, ' ')] FROM docs WHERE len(words) IN (1, 2)
),
held AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, component_id
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sets USING (doc_id)
"""

HOST_RULE_RESULTS = rf"""
WITH docs AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
{_TRIGRAMS_CTE},
repeats AS (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeats) GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, host
    FROM docs LEFT JOIN covered USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS n, avg(base_failed::INT) AS rate
    FROM measured WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT *, avg(rate) OVER () AS mean, var_samp(rate) OVER () AS spread,
        avg(1 / n) OVER () AS chance
    FROM hosts
),
rates AS (
    SELECT host, (spread / (mean * (1 - mean)) - chance) / (1 - chance) AS correlation,
        CASE WHEN spread IS NULL OR mean IN (0, 1) OR chance = 1 THEN 2
            ELSE greatest(1 / greatest(correlation, 1 / 10001) - 1, 2) END AS strength,
        (rate * n + mean * strength) / (n + strength) AS host_failure_rate,
        host_failure_rate > 0.5 AS fails
    FROM moments
)
SELECT measured.* EXCLUDE (host), NOT base_failed AND fails IS NOT TRUE AS kept, measured.host,
    host_failure_rate, fails IS TRUE AS host_failed
FROM measured LEFT JOIN rates ON measured.host = rates.host
"""

NEAR_DUPLICATE_VECTORS = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, vector, sqrt(list_dot_product(vector, vector)) AS norm
    FROM (SELECT vec_id, [x::DOUBLE FOR x IN embedding IF isfinite(x)] AS vector, embedding
          FROM embeddings)
    WHERE len(vector) = len(embedding) AND len(vector) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM vectors one JOIN vectors other
        ON len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
    WHERE one.norm * other.norm > 0
        AND list_dot_product(one.vector, other.vector) / (one.norm * other.norm) >= 0.9
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWER.format("text")}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, size, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, size, unnest({_NGRAMS}) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
    )
    GROUP BY lang, phrase, size HAVING f >= 30
),
cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head,
        array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, size)) AS k FROM frequent) candidate
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = candidate.lang AND longer.size > candidate.size
            AND contains(' ' || longer.phrase || ' ', ' ' || candidate.phrase || ' ')
            AND 100 * longer.f >= 80 * candidate.f
    )
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, tails.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN frequent heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent tails ON tails.lang = cuts.lang AND tails.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
