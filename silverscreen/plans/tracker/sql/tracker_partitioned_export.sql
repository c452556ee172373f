SELECT device_id, steps, eventtime, p_eventdate FROM bronze_readings WHERE status IN ('loaded', 'new')
