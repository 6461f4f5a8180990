-- Matches whose win type is missing.
SELECT * FROM match_details WHERE win_type IS NULL
