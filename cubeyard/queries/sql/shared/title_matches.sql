-- uses: folded_titles
-- Each distinct saved search with the cubes that match it, or with nulls.
WITH queries AS (
    SELECT list_sort(list_distinct([w FOR w IN string_split(lower(strip_accents(array_to_string(terms, ' '))), ' ')
                                    IF w != ''])) AS words,
           count(*) AS n_searches
    FROM saved_searches GROUP BY 1
)
SELECT array_to_string(words, ' ') AS query_text, table_id, title, n_searches
FROM queries LEFT JOIN folded_titles ON len([w FOR w IN words IF contains(folded, w)]) = len(words)
WHERE len(words) > 0
