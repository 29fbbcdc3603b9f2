SELECT count(*) AS current_transaction_count
FROM live_state
WHERE kind = 'lock' AND lockable_object_type = 'transactionid' AND pid <> 1002
