SELECT run_ts, category, strftime(timezone('UTC', run_ts), '%Y%m%dT%H%M%S') AS run_id, 'y=' || strftime(timezone('UTC', run_ts), '%Y-%m') || '/d=' || strftime(timezone('UTC', run_ts), '%d') AS day_dir,
       category || '/' || 'y=' || strftime(timezone('UTC', run_ts), '%Y-%m') || '/d=' || strftime(timezone('UTC', run_ts), '%d') || '/data_' || strftime(timezone('UTC', run_ts), '%Y%m%dT%H%M%S') || '.json' AS object_key,
       'category=' || category || '/' || 'y=' || strftime(timezone('UTC', run_ts), '%Y-%m') || '/d=' || strftime(timezone('UTC', run_ts), '%d') || '/run=' || strftime(timezone('UTC', run_ts), '%Y%m%dT%H%M%S') AS run_dir
FROM (SELECT DISTINCT run_ts, category FROM responses)
