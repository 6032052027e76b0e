-- Hits, false alarms and misses, with every repeat counted.
-- uses: labelled_countings
SELECT * EXCLUDE (counting) FROM labelled_countings WHERE counting = 'rows'
