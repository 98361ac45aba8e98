-- Names on more than one row of the raw extract, with their sorted distinct clubs.
SELECT player AS player_name,
       count(*) AS rows,
       CAST(count(DISTINCT squad) AS BIGINT) AS n_clubs,
       list_sort(list(DISTINCT squad)) AS clubs
FROM stat_extract
GROUP BY player
HAVING count(*) > 1
