SELECT * FROM booking WHERE user_id IS NOT NULL AND booking_id IS NOT NULL
