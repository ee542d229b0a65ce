-- Every stored play with its time of day.
SELECT *,
       CASE WHEN hour(timezone('UTC', played_at)) >= 18 THEN 'AFTERNOON'
            WHEN hour(timezone('UTC', played_at)) >= 10 THEN 'MORNING'
            ELSE 'NIGHT' END AS time_bucket
FROM listening_records
