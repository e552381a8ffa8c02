SELECT * EXCLUDE (delivery_no) FROM car_sales_increments EXCEPT SELECT * FROM car_sales
