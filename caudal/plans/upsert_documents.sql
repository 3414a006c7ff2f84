-- Profile documents after replacing them with each user's latest patch, inserting absent users.
WITH d AS (
  SELECT user_id, arg_max({'display_name': display_name, 'email': email, 'created_at': created_at, 'salary': salary}, seq) AS r
  FROM profile_patches GROUP BY user_id
)
SELECT coalesce(d.user_id, p.user_id) AS user_id,
       CASE WHEN d.user_id IS NOT NULL THEN d.r.display_name ELSE p.display_name END AS display_name,
       CASE WHEN d.user_id IS NOT NULL THEN d.r.email ELSE p.email END AS email,
       CASE WHEN d.user_id IS NOT NULL THEN d.r.created_at ELSE p.created_at END AS created_at,
       CASE WHEN d.user_id IS NOT NULL THEN d.r.salary ELSE p.salary END AS salary,
       d.user_id IS NOT NULL AS from_patch
FROM profiles p FULL OUTER JOIN d ON p.user_id = d.user_id
