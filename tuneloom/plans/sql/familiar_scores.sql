-- The eligible heard songs with filled tastes and their score at each time of day.
SELECT *,
       0.3 * morning_ratio + 0.05 * (afternoon_ratio + night_ratio) + taste AS morning_score,
       0.3 * afternoon_ratio + 0.05 * (morning_ratio + night_ratio) + taste AS afternoon_score,
       0.3 * night_ratio + 0.05 * (morning_ratio + afternoon_ratio) + taste AS night_score
FROM (
    SELECT *, coalesce(u1_score, u1_median) AS u1, coalesce(u2_score, u2_median) AS u2,
           coalesce(u3_score, u3_median) AS u3, 0.2 * (u1 + u2 + u3) AS taste
    FROM {{eligible_songs}}
    JOIN {{genre_score_medians}} USING (genre)
    WHERE is_listened_before
)
