-- Four rows per sale: the member of each dimension. booked is the date_id if that is valid.
SELECT unnest(['branch', 'dealer', 'model', 'date']) AS dimension,
       unnest([branch_id, dealer_id, model_id, date_id]) AS member_id,
       unnest([branch_name, dealer_name, model_category, NULL]) AS member_label,
       CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') THEN date_id END AS booked,
       revenue, delivery_no
FROM $refined_batches
