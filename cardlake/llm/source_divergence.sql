-- How the sources of each language differ in their words, over a view
-- "documents"; shares are whole billionths.
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
),
occurrences AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
vocabulary AS (SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
kept AS (SELECT lang, count(*) AS v FROM vocabulary GROUP BY lang),
counted AS (SELECT lang, source, term, count(*) AS n FROM occurrences SEMI JOIN vocabulary USING (lang, term) GROUP BY ALL),
totals AS (
  SELECT lang, source, coalesce(total, 0) AS total, coalesce(v, 0) AS v
  FROM (SELECT DISTINCT lang, source FROM docs)
  LEFT JOIN (SELECT lang, source, sum(n) AS total FROM counted GROUP BY ALL) USING (lang, source)
  LEFT JOIN kept USING (lang)
),
shares AS (
  SELECT lang, source, term, coalesce(n, 0) AS n, 1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // (total + 5 * v) AS share
  FROM totals JOIN vocabulary USING (lang) LEFT JOIN counted USING (lang, source, term)
),
overall AS (
  SELECT lang, term, 1 + 1000000000::HUGEINT * (sum(n) + 5) // (any_value(total) + 5 * any_value(v)) AS share
  FROM shares JOIN (SELECT lang, sum(total) AS total, any_value(v) AS v FROM totals GROUP BY lang) USING (lang)
  GROUP BY lang, term
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(d.value, 0) AS value
  FROM totals a JOIN totals b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(abs(x.share - y.share)) AS value
             FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source
             GROUP BY ALL) d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
),
above AS (
  SELECT s.lang, s.source, s.term AS item, s.share - o.share AS value
  FROM shares s JOIN overall o ON s.lang = o.lang AND s.term = o.term
  WHERE s.n > 0 AND s.share > o.share
)
SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank
FROM pairs
UNION ALL
SELECT lang, source, 'term', item, value::BIGINT, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank
FROM above QUALIFY rank <= 50
