-- Every readings row with its UTC date, as stored and read back.
SELECT *, CAST(to_timestamp(floor(epoch(ts) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS date FROM readings
