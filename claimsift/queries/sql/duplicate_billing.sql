SELECT patient_id, provider_id, service_date, claim_amount, code_set AS procedure_codes,
    list_sort(list(DISTINCT claim_id)) AS claim_ids, count(DISTINCT claim_id) AS claim_count,
    claim_amount * (claim_count - 1) AS excess_amount
FROM (SELECT *, list_sort(list_distinct(procedure_codes)) AS code_set FROM warehouse_claims)
WHERE service_date IS NOT NULL AND len(code_set) > 0
GROUP BY patient_id, provider_id, service_date, claim_amount, code_set
HAVING claim_count > 1
