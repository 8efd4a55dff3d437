-- The user dimension as stored (what a lossless text round trip returns).
SELECT id, login, display_name, type, broadcaster_type, description,
       profile_image_url, offline_image_url, view_count, created_at
FROM user_profiles
