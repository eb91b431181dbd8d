SELECT *, rank() OVER (ORDER BY AverageRating DESC NULLS LAST) AS RateRank FROM {{rated_events}}
