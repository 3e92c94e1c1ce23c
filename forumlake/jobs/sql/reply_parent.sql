SELECT child.id AS source_id, parent.*
FROM replies child LEFT JOIN replies parent ON parent.id = child.parent_id
