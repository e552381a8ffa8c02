SELECT * EXCLUDE (delivery_no), delivery_no FROM $refined_batches
