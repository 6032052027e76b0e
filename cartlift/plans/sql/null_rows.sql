-- The source rows with a gap.
-- uses: source_rows
SELECT * EXCLUDE (has_gap) FROM source_rows WHERE has_gap
