-- uses: folded_documents
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text
    FROM folded_documents
), occurrences AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT id) >= 30
), in_lang AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q FROM kept
), counted AS (
    SELECT lang, source, term, q, count(id)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN in_lang USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), in_group AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counted
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), distances AS (
    SELECT lang, own.source, other.source AS item, sum(abs(own.p - other.p)) AS value
    FROM in_group own JOIN in_group other USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, own.source, other.source AS item FROM sources own JOIN sources other USING (lang))
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM in_group WHERE n > 0 AND p > q
)
SELECT
    lang,
    source,
    part,
    item,
    value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
