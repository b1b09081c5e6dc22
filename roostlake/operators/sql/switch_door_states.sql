-- Door status implied by each limit-switch reading.
SELECT site_id, ts,
  CASE WHEN coalesce(top, false) AND coalesce(bottom, false) THEN 'error'
       WHEN coalesce(top, false) THEN 'open'
       WHEN coalesce(bottom, false) THEN 'closed' END AS door_status
FROM switch_events
