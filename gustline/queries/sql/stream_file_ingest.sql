SELECT * FROM bronze_uploaded_files
