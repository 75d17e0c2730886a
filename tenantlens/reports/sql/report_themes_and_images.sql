WITH packages AS (
    SELECT report_id, unnest(doc->'$.resourcePackages[*].resourcePackage') AS package
    FROM report_documents),
packaged AS (
    SELECT report_id, (package->>'type')::DOUBLE AS kind, unnest(package->'$.items[*]') AS item
    FROM packages)
SELECT report_id, if(kind = 2, 'theme', 'image') AS resource_kind,
       item->>'name' AS resource_name, item->>'path' AS resource_path
FROM packaged WHERE kind IN (1, 2)
