-- User ids stored more than once, with their distinct versions.
SELECT id, count(*) AS rows,
       count(DISTINCT (id, login, display_name, type, broadcaster_type, description,
                       profile_image_url, offline_image_url, view_count, created_at)) AS variants
FROM user_profiles GROUP BY id HAVING count(*) > 1
