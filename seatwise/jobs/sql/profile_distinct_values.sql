SELECT DISTINCT 'status' AS column_name, status AS value FROM booking UNION ALL SELECT DISTINCT 'checkin_status', checkin_status FROM booking
