-- One season of deliveries with the match date as day-first text.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(match_date, '[0-9]+/[0-9]+/[0-9]{4}')
         THEN strftime(try_strptime(match_date, '%m/%d/%Y'), '%d-%m-%Y') END AS match_date
)
FROM ball_by_ball
WHERE season = {season}
