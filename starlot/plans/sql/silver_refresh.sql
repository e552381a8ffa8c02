SELECT * FROM $refined_sales
