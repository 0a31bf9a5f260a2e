-- uses: last_edits
SELECT article, plan_date, change_id, changed_at, op = 'delete' AS is_deleted,
    if(op = 'upsert', COLUMNS(* EXCLUDE (
        article, plan_date, change_id, changed_at, logged_at, editor_id, op, date_text)), NULL)
FROM last_edits
