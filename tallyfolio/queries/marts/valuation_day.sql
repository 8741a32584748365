-- The last day of the calendar.
SELECT DATE '2025-12-31' AS as_of
