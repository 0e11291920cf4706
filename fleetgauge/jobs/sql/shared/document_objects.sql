-- DuckDB's parser also accepts NaN, Infinity and trailing commas, which JSON does not.
SELECT *, if(json_valid(doc) AND regexp_matches(doc, '^\s*\{')
             AND NOT regexp_matches(regexp_replace(doc, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'),
             doc, NULL) AS object
FROM indexed_docs
