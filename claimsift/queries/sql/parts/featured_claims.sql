-- Warehouse claims with the four flags.
SELECT *,
    (claim_status IS NOT DISTINCT FROM 'DENIED')::INT AS status_denied,
    (claim_status IS NOT DISTINCT FROM 'PAID')::INT AS status_paid,
    (place_of_service IS NOT DISTINCT FROM 'ER')::INT AS is_er,
    (place_of_service IS NOT DISTINCT FROM 'Inpatient')::INT AS is_inpatient
FROM warehouse_claims
