-- Direct children per parent.
SELECT parentid, count(*) AS children
FROM category_tree
WHERE parentid IS NOT NULL
GROUP BY parentid
