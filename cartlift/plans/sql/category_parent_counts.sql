-- Parents per category.
SELECT categoryid, count(parentid) AS parents FROM category_tree GROUP BY categoryid
