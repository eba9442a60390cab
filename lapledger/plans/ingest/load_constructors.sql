SELECT * FROM typed_constructors
