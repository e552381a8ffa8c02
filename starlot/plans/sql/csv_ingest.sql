SELECT * FROM $csv_sales
