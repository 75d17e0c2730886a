WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
windows AS (
    SELECT lang, unnest([words[i:i + 2] FOR i IN range(1, len(words) + 1)]) AS words FROM pieces),
counted AS MATERIALIZED (
    SELECT lang, words[:size] AS phrase, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS size FROM windows)
    GROUP BY ALL),
candidates AS (SELECT * FROM counted WHERE len(phrase) > 1 AND f >= 10),
weakest_cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS k FROM candidates) c
    JOIN counted head ON head.lang = c.lang AND head.phrase = c.phrase[:k]
    JOIN counted rest ON rest.lang = c.lang AND rest.phrase = c.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
nested AS (
    SELECT lang, unnest([phrase[:2], phrase[2:]]) AS phrase, f
    FROM candidates WHERE len(phrase) = 3),
kept AS (
    SELECT w.* REPLACE (array_to_string(w.phrase, ' ') AS phrase)
    FROM weakest_cuts w
    ANTI JOIN nested ON nested.lang = w.lang AND nested.phrase = w.phrase AND 100 * f >= 50 * a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, count(*) AS n FROM windows GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
