-- Justification ids sharing each text.
SELECT reason, COUNT(reason_id) AS ids, list_sort(list(reason_id)) AS reason_ids FROM reasons GROUP BY reason
