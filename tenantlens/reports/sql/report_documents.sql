-- The newest definition of each report; `doc` is null if it is unreadable.
SELECT item_id AS report_id, workspace_id, fetched_at, doc
FROM decoded_fetches WHERE file_path = 'report.json' AND is_newest
