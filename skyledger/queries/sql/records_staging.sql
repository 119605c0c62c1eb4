-- uses: extract_to_staging
-- Staging as extracted from the landing files. Statements used after it read it for the given table.
SELECT * FROM extract_to_staging
