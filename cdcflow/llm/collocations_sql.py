"""DuckDB reference query that defines the expected output of ``phrase_collocations``."""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
counts AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
                 lambda first: array_to_string(words[first:first + size - 1], ' '))) AS phrase
          FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces))
    GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS (
    SELECT lang, phrase, size, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30),
contained AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(a) AS longer
    FROM (SELECT *, unnest(range(first, size + 1)) AS last
          FROM (SELECT *, unnest(range(1, size)) AS first FROM candidates))
    WHERE last - first + 1 < size GROUP BY 1, 2),
cuts AS (
    SELECT c.lang, c.phrase, a, k, head.f AS l, tail.f AS r,
           (2000000 * a::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN totals USING (lang) LEFT JOIN contained USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000"""
