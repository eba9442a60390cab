SELECT driver_id, strftime(dob, '%Y-%m-%d %H:%M:%S') AS dob_corrected, dob_corrected AS dob_legacy
FROM typed_drivers
