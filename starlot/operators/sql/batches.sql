-- The history, with a null delivery_no, and all deliveries.
SELECT *, NULL::INTEGER AS delivery_no FROM car_sales
UNION ALL
SELECT * FROM car_sales_increments
