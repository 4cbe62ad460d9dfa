-- The published snapshot of run 20251222T060000Z as stored.
SELECT * FROM gold_history WHERE run_id = '20251222T060000Z'
