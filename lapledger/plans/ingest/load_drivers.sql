SELECT * FROM typed_drivers
