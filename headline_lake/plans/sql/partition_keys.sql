SELECT layer, category, cursor_date,
       'y=' || strftime(cursor_date, '%Y-%m') || '/d=' || strftime(cursor_date, '%d') AS day_dir,
       category || '/y=' || strftime(cursor_date, '%Y-%m') || '/d=' || strftime(cursor_date, '%d') AS path
FROM (SELECT DISTINCT layer, category, cursor_date FROM cursor_log)
