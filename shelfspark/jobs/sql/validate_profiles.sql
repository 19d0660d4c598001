SELECT DISTINCT profile_id, pick_no, sent.title, sent.rating,
       CASE WHEN sent.title IS NULL THEN 'no_title'
            WHEN (sent.rating IN (1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) IS NOT TRUE THEN 'bad_rating'
            WHEN first_mentions.title IS NULL THEN 'repeated_title'
            WHEN picks.title IS NULL THEN 'over_limit'
            ELSE 'accepted' END AS status
FROM reader_profiles sent
LEFT JOIN first_mentions USING (profile_id, pick_no)
LEFT JOIN picks USING (profile_id, pick_no)
