SELECT * FROM typed_results
