-- Claims with missing cells as null.
SELECT $cells() FROM claims
