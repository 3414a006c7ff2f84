-- Profiles after upserting masked fields; per field the highest-seq patch naming it wins.
WITH f AS (
  SELECT user_id, arg_max({'v': display_name}, seq) FILTER (WHERE list_contains(mask, 'display_name')) AS p_display_name, arg_max({'v': email}, seq) FILTER (WHERE list_contains(mask, 'email')) AS p_email, arg_max({'v': created_at}, seq) FILTER (WHERE list_contains(mask, 'created_at')) AS p_created_at, arg_max({'v': credit}, seq) FILTER (WHERE list_contains(mask, 'credit')) AS p_credit, arg_max({'v': salary}, seq) FILTER (WHERE list_contains(mask, 'salary')) AS p_salary, arg_max({'v': self_employed}, seq) FILTER (WHERE list_contains(mask, 'self_employed')) AS p_self_employed
  FROM profile_patches GROUP BY user_id
)
SELECT coalesce(pr.user_id, f.user_id) AS user_id, CASE WHEN f.p_display_name IS NOT NULL THEN f.p_display_name.v ELSE pr.display_name END AS display_name, CASE WHEN f.p_email IS NOT NULL THEN f.p_email.v ELSE pr.email END AS email, CASE WHEN f.p_created_at IS NOT NULL THEN f.p_created_at.v ELSE pr.created_at END AS created_at, CASE WHEN f.p_credit IS NOT NULL THEN f.p_credit.v ELSE pr.credit END AS credit,
       CASE WHEN f.p_salary IS NOT NULL THEN f.p_salary.v ELSE pr.salary END AS salary, CASE WHEN f.p_self_employed IS NOT NULL THEN f.p_self_employed.v ELSE pr.self_employed END AS self_employed
FROM profiles pr FULL OUTER JOIN f ON pr.user_id = f.user_id
