SELECT * FROM typed_sprint_results
