-- The outreach list without repeats.
SELECT DISTINCT * FROM outreach_list
