-- Lower-cased promoter names held by two or more ids.
SELECT lower(username) AS name, count(DISTINCT id) AS n, list_sort(list(DISTINCT id)) AS ids
FROM promoter WHERE username IS NOT NULL
GROUP BY lower(username) HAVING count(DISTINCT id) >= 2
