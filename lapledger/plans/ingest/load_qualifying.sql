SELECT * FROM typed_qualifying
