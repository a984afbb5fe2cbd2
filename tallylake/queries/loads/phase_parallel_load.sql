SELECT *, TIMESTAMPTZ '2025-06-30 23:00:00+00' AS _ingested_at, 'billing_db' AS _source_system,
       'run-1' AS _process_id
FROM opportunity_phases
