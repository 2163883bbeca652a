-- uses: profile_columns
SELECT table_name, column_name, missing_rows, missing_percent FROM profile_columns WHERE missing_rows > 0
