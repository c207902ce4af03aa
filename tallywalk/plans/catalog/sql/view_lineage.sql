SELECT *, EXISTS (SELECT 1 FROM views v WHERE v.run_ms = p.run_ms AND v.view_name = p.source_name) AS is_view
FROM view_paths p
