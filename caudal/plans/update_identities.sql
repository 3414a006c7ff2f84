-- Profiles after setting e-mail and name by old e-mail; the greatest new e-mail wins per old e-mail.
WITH best AS (
  SELECT old_email, arg_max({'e': new_email, 'n': display_name}, new_email) AS m FROM identity_moves GROUP BY old_email
)
SELECT p.user_id,
       CASE WHEN b.m IS NOT NULL THEN b.m.e ELSE p.email END AS email,
       CASE WHEN b.m IS NOT NULL AND b.m.n IS NOT NULL THEN b.m.n ELSE p.display_name END AS display_name
FROM profiles p LEFT JOIN best b ON p.email = b.old_email
