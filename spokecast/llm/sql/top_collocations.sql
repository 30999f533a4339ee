-- uses: folded_documents
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM folded_documents
    )
), frequent AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS phrase
        FROM pieces, range(1, 5) widths(width)
    )
    GROUP BY ALL
    HAVING f >= 30
), cuts AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, rest.f AS r,
        (2000000::HUGEINT * whole.f // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.phrase = whole.phrase[:k]
    JOIN frequent rest ON rest.lang = whole.lang AND rest.phrase = whole.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
), inner_parts AS (
    SELECT lang, phrase[first:last] AS phrase, f
    FROM frequent, range(1, 5) firsts(first), range(1, 5) lasts(last)
    WHERE first < last AND last <= len(phrase) AND last - first + 1 < len(phrase)
), standing AS (
    SELECT * REPLACE (array_to_string(phrase, ' ') AS phrase)
    FROM cuts ANTI JOIN inner_parts longer
        ON longer.lang = cuts.lang AND longer.phrase = cuts.phrase AND 100 * longer.f >= 80 * a
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase,
    a,
    l,
    r,
    n,
    score
FROM standing JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
