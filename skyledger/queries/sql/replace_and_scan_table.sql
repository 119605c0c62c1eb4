SELECT * FROM records_staging
