-- Distinct win types, NULL included.
SELECT DISTINCT win_type FROM match_details
