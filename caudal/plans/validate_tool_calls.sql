-- Status of every structured tool call against the tool registry.
WITH reg(tool, req) AS (VALUES ('search_pages', ['query']), ('read_page', ['page_id']), ('create_page', ['title', 'content']),
  ('update_page', ['page_id', 'content']), ('delete_page', ['page_id']), ('append_to_page', ['page_id', 'content']),
  ('list_tables', []::VARCHAR[]), ('insert_row', ['table_id', 'properties'])),
s AS (SELECT DISTINCT ON (run_id, step) run_id, step, tool, args FROM agent_steps WHERE tool IS NOT NULL)
SELECT s.run_id, s.step, s.tool, CASE WHEN reg.tool IS NULL THEN 'unknown_tool'
              WHEN NOT coalesce(json_valid(s.args) AND json_type(s.args) = 'OBJECT', false) THEN 'bad_json'
              WHEN len(list_filter(reg.req, lambda k: NOT list_contains(json_keys(s.args), k))) > 0 THEN 'missing_args'
              WHEN len(list_filter(json_keys(s.args), lambda k: NOT list_contains(reg.req, k))) > 0 THEN 'unexpected_args'
              ELSE 'ok' END AS status
FROM s LEFT JOIN reg ON reg.tool = s.tool
