-- Landed lookups, copies once, for users the dimension already holds.
SELECT DISTINCT id, fetched_at FROM user_lookups
WHERE id IN (SELECT id FROM user_profiles)
