SELECT parent.id AS source_id, child.*
FROM replies parent JOIN replies child ON child.parent_id = parent.id
